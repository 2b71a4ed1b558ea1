"""Structured Streaming jobs that incrementally update warehouse tables as input arrives.

Revisions can arrive arbitrarily late, so the streams have no watermarks and state can never be
evicted. State is therefore stored in warehouse tables rather than on the executors. Checkpoints
track which files have been processed, and every micro-batch is idempotent on replay.
"""
