"""Indicators and signals."""
