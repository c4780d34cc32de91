"""Data sources and sinks: topics, lake zones, CSV directories and table exports."""
