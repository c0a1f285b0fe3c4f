"""Machine learning models. Each is trained on Spark, saved as a table, and applied from it with SQL expressions."""
