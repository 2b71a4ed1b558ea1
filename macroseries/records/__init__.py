"""Validation of incoming records and analysis of how they revise stored values."""
