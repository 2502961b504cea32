"""Dimensional models, reports, quality checks and table layouts."""
