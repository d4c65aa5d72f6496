"""Utilities for distributing skewed keys and large groups across tasks."""
