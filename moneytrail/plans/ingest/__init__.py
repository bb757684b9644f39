"""Jobs that ingest messages and lookup files into the warehouse, graph and quarantine."""
