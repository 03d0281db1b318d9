"""Spark jobs for movie recommenders and a hospital cohort study."""

__version__ = "0.1.0"
