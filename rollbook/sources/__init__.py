"""Data sources and sinks: APIs, landed files, rule files and stored tables."""
