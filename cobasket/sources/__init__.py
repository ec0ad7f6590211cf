"""Readers and writers: Parquet tables, the raw pair text, the JSON review feed, sinks."""
