"""Graph algorithms on edge DataFrames with the columns ``src`` and ``dst``."""
