"""Performance, risk and co-movement across the market."""
