"""Writers for files, Parquet tables, SQL databases and the load state."""
