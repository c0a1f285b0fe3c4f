"""Balcão: retail sales, customer and price analytics on Apache Spark."""
