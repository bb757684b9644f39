"""Jobs that derive, validate and repair the stored warehouse, graph and lookup tables."""
