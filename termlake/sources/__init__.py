"""Data sources and sinks: directories, catalog tables, call logs and the matching service."""
