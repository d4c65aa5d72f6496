"""DataFrame transformations, each applied to all symbols at once."""
