"""Output sinks: a directory of Parquet tables, the Spark catalog or a relational database."""
