"""Data quality: row-level rules, checks on published tables, audits and profiling of the raw exports."""
