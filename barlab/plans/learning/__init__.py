"""Machine learning models and statistical estimates."""
