"""The grid hierarchy: substations, feeders, transformers and meters."""
