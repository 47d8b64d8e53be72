"""Data quality: profiling, the raw data quality gate, table integrity tests, and audits."""
