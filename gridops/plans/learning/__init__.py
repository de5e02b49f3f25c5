"""Spark ML models trained on meter history."""
