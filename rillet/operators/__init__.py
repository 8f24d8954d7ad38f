"""Core operators: functions that take DataFrames and return DataFrames or small immutable models."""
