"""Dashboard data: overviews, price histories and recent signals."""
