"""Layers of the service-area map."""
