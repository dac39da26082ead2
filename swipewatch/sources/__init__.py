"""Data sources and sinks: the topic, Parquet and database tables, and CSV reports."""
