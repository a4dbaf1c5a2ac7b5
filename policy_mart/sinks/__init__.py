"""Sinks: stored Parquet tables, dated report exports, JSON and CSV extracts, and SQL databases over JDBC."""
