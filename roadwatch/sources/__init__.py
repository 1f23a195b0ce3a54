"""Inputs and outputs: Parquet tables, landing folders of raw text, typed
ingest with validation and CSV results."""
