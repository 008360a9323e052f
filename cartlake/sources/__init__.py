"""Data sources and storage: landing folders, Parquet extracts and lakehouse tables."""
