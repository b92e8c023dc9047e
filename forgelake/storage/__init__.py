"""Table storage layout and overwrite logic, using plain Parquet folders on any Hadoop file system."""
