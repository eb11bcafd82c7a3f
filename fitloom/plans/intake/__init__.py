"""Data ingestion: initial table profiling, and validation and loading of incoming CSV files."""
