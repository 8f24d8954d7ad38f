"""Built-in jobs that run on a directory of Parquet tables; see ``rillet.sources.tables``.

Every job is a function ``job(spark, data_dir, work_dir=None)`` that returns a DataFrame. It stores
its models, quarantined rows, outputs and checkpoints under ``work_dir``, and resumes from there if
rerun after a failure. ``work_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
"""
