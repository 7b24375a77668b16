"""Batch jobs, with one package per pipeline stage.

In each package, ``queries.py`` runs the jobs on a data directory, with functions that take
``(spark, data_dir)``. The other modules take DataFrames and paths. Where a result can be expressed
in SQL, a ``.sql`` file of the same name holds the DuckDB equivalent, and the tests compare the two.
"""
