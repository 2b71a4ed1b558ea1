"""Batch jobs that write to the warehouse. Each is safe to interrupt at any point and rerun."""
