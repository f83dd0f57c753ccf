"""Named queries over a directory of stored tables.

Every query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that wrap a job also write that
job's outputs to a scratch directory; call the job directly to choose the output path. The ``*_sql``
modules hold the equivalent DuckDB SQL for each dataset, and the tests compare the results of the two.
"""
