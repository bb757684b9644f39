"""Jobs for model training, scoring and evaluation on held-out data."""
