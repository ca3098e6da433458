"""Named jobs over a folder of tables: each takes ``(spark, base_dir)``.

A job reads the tables it needs from ``base_dir`` (``<name>.parquet``), runs
the operators and returns a DataFrame; jobs that also write tables write below
the session's shared folder (``spark.checkpoint.dir``).
"""
