"""I/O for landing zone responses, Parquet tables, the catalog and temporary storage."""
