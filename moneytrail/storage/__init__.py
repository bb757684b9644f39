"""Storage layer: Parquet tables with atomic writes, and scratch space on shared storage."""
