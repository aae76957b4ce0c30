"""Data sources and storage: source tables, landed CSV files, and stored tables."""
