"""Data sources and sinks: table schemas, message and file parsers, and output tables."""
