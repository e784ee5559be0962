"""Data sources and sinks: publishers, files, input tables and stored tables."""
