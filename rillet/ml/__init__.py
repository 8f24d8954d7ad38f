"""Estimators and models for ``pyspark.ml`` pipelines."""
