"""Reports over the warehouse, the graph and the message log."""
