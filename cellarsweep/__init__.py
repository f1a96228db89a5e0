"""Spark jobs that keep a large wine catalog searchable, tagged and free of duplicates."""

__version__ = "0.1.0"
