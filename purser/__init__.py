"""Purser: profiling, feature preparation and binary classification of passenger manifests on Spark."""

__version__ = "0.1.0"
