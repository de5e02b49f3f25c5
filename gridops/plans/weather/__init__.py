"""Storms and the assets, trucks and outages within their footprints."""
