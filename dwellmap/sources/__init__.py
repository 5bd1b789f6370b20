"""Table definitions, and the readers and writers for Parquet folders, databases and GeoJSON."""
