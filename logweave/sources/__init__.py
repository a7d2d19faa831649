"""Readers: Parquet tables, captured and live message topics, text and CSV files, replay sources."""
