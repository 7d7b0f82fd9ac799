"""Topics (Kafka or Parquet folders) and stored tables (Parquet, versioned Parquet, JDBC)."""
