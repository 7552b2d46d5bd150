"""Built-in queries over a directory of Parquet tables; see :mod:`farflung.sources.dataset`.

Each query takes a session and the dataset directory and returns a DataFrame. Queries that write
tables also accept ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
