"""Sources: Parquet tables with declared schemas and JDBC queries."""
