"""Windowed aggregations, alerts and live tables over the message stream."""
