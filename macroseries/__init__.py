"""Spark pipelines that turn published economic time series into validated marts and reports."""
