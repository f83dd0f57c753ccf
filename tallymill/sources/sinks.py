"""Distributed writers for CSV tables and text reports.

Each output is a directory of part files whose names sort in row order. Reruns overwrite the previous
output, so rows are never duplicated. Writing to an existing path these writers did not create fails.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from tallymill.sources import filesystem


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites ``path`` only if a sibling marker file shows this module created it."""
    spark = df.sparkSession
    parent, slash, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{slash}.{name}.tallymill"
    if filesystem.exists(spark, marker_path):
        return df.write.mode("overwrite")
    if filesystem.exists(spark, path):
        raise FileExistsError(
            f"{path} is not an output of this library and will not be replaced"
        )
    filesystem.create_marker(spark, marker_path)
    return df.write


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), escape: str = '"'
) -> None:
    """Write UTF-8 CSV with a header row, partitioned by ``partition_by``, preserving string values exactly.

    Embedded quotes are doubled by default. With a custom ``escape`` they are escaped and all fields are quoted.
    """
    writer = _safe_overwrite_writer(df, path).partitionBy(*partition_by)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path,
        header=True,
        escape=escape,
        quoteAll=escape != '"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_lines(
    df: DataFrame,
    line: Column,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int = 0,
) -> None:
    """Write ``line`` for each row in DataFrame order, with at most ``rows_per_file`` rows per file if set.

    File names sort in row order for up to 100,000 partitions of up to 1,000 files each.
    """
    lines_df = df.select(*partition_by, line.alias("value"))
    _safe_overwrite_writer(lines_df, path).partitionBy(*partition_by).option(
        "maxRecordsPerFile", rows_per_file
    ).text(path)


def read_output_lines(
    spark: SparkSession, path: str, line_end: str | None = "\n"
) -> DataFrame:
    """Read :func:`write_lines` output into a ``line`` column. If ``line_end`` is None, split on LF, CR and CRLF."""
    return spark.read.text(path, lineSep=line_end).withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a Parquet table with the given writer ``options`` and return a DataFrame that reads it back."""
    _safe_overwrite_writer(df, path).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
