"""Table dependencies, expressed as lazy views for reports and as the refresh job that publishes the tables."""
