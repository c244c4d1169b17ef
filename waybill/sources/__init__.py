"""Data sources and sinks: operational tables, SQL databases and Parquet directories."""
