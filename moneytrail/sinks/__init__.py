"""Sinks for the warehouse, graph store, quarantine, statement files and external graph database."""
