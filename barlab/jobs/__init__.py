"""Batch jobs that take paths, write tables, and are safe to rerun after an interruption."""
