"""Readers for the input tables and for the files that the three publishers deliver."""
