"""Sources: stored Parquet tables, delivered CSV text, and SQL databases over JDBC."""
