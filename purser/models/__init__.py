"""Binary classifiers implemented as ``pyspark.ml`` estimators, with hyperparameter tuning.

Every fit starts by aggregating the labelled rows into patterns: distinct feature vectors, each with
a row count and a positive label count. Training on these weighted patterns produces the same model
as training on the original rows.
"""
