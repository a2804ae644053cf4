"""Whole jobs: each reads the tables under ``data_dir`` and returns a result DataFrame."""
