"""Network analysis of the links between customers and accounts."""
