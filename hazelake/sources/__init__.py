"""Data sources and sinks: the remote feeds, their raw responses and the lake's tables."""
