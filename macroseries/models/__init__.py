"""Statistical models for trends, common shocks, forecasts, peer groups and anomaly scores."""
