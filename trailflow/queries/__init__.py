"""Job entry points. Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the input tables as ``<table>.parquet``. Jobs that write tables also take ``output``, which
defaults to a new folder under ``spark.checkpoint.dir``. ``event`` specifies the race's date, time zone and sheets.
The ``*_sql`` modules provide reference implementations in plain DuckDB SQL, not designed to scale, and the tests
compare each job against its reference query.
"""
