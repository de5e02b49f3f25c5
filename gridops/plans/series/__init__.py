"""Time-series analysis of meter tags and truck metrics."""
