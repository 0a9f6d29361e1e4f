"""Data quality checks, quality gates and trend monitoring."""
