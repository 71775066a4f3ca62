"""Reading and writing: Parquet tables, CSV, registry snapshots, whole-file PDF reading, versioned outputs."""
