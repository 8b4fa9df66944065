"""Structured Streaming: helpers to run queries to completion, and live jobs on the bronze feeds."""
