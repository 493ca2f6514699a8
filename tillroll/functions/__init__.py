"""Column expressions shared by all jobs: money, dates, text and data quality rules."""
