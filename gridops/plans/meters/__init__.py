"""Dashboards and reports on meter readings and alerts."""
