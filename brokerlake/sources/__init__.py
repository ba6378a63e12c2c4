"""Sources and sinks: raw feeds, CSV extracts, delivered call files and stored tables."""
