"""Data quality checks: declarative rules, freshness, anomaly detection and reconciliation."""
