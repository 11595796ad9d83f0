"""Data sources and sinks: schemas, JSON messages, topics, streams and Parquet tables."""
