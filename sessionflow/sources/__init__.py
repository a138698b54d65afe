"""File readers and writers for CSV exports, Parquet datasets and partitioned tables."""
