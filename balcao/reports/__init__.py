"""Queries for the commercial, customer, pricing and executive dashboards."""
