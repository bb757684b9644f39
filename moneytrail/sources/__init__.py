"""Data sources: message streams, exported lookup files and stored datasets."""
