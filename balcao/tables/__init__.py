"""Definitions and transformations for the bronze, silver and gold tables."""
