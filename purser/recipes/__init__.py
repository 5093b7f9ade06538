"""Feature recipes for passenger manifests. Each is a ``pyspark.ml`` pipeline that appends feature columns.

A recipe computes all its statistics from the rows it is fitted on. With ``per_dataset``, it expects the union of
both manifests with a ``dataset`` column and computes medians, means and scaling parameters separately for each.
"""
