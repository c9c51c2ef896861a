"""Table definitions, with readers and writers for Parquet, text, CSV and JDBC."""
