"""Reports on money flows, data quality and fraud."""
