"""Batch reports for dashboards and the public."""
