"""Data quality checks and cleaned views for feed responses and lake tables."""
