"""Data sources and sinks: input tables, the raw feed, topics and the data lake."""
