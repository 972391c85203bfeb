"""Built-in jobs that run on a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs never modify the data folder. Any output is written under ``output_dir`` or, if that is not
set, to a new folder under ``spark.checkpoint.dir``.
"""
