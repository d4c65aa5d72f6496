"""Models fitted to bar data, and estimators that require sampling or iteration."""
