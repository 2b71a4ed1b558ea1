"""Time-series and cross-area analysis beyond the four marts."""
