"""Data sources and sinks: the site's tables, text files and persisted results."""
