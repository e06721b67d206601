"""Statistical models of the stored panel. All data passes run in Spark; only parameters reach the driver."""
