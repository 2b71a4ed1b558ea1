"""Storage layer: Parquet tables with atomic commits, so readers never see a partial write."""
