"""Outage analytics: impact, location, duration and crew dispatch."""
