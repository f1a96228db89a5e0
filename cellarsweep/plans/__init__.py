"""Batch jobs and reports for the wine catalog, implemented as DataFrame transformations."""
