"""Batch jobs that combine operators and store result tables in a category."""
