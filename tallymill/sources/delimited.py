"""Readers for delimited text files with a header row.

Spark reads each multiline CSV file in a single task, regardless of its size. These readers split large files
into records in parallel (see :mod:`.splits`), then parse each record with Spark's own CSV parser.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.functions.text import strip_carriage_return
from tallymill.sources.files import Reader
from tallymill.sources.splits import (
    Paths,
    RecordFormat,
    read_split_records,
    build_large_file_filter,
    source_file_name,
)

MALFORMED_RECORD_COLUMN = "malformed_record"

# Spark reads unquoted empty fields as null, as well as any field that equals the nullValue option.
_UNMATCHABLE_SENTINEL = "\uffff\0\uffff"


def build_string_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in column_names])


def _strip_trailing_cr(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Strip the CR left by a CRLF line ending from the last populated column among ``column_names``."""
    columns = [df[f"`{name}`"] for name in column_names]
    stripped = (
        F.nullif(
            F.when(next_col.isNull(), strip_carriage_return(col)).otherwise(col),
            F.lit(""),
        )
        for col, next_col in zip(columns, [*columns[1:], F.lit(None)])
    )
    return df.withColumns(dict(zip(column_names, stripped)))


def read_unquoted_csv(
    spark: SparkSession, path: str, column_names: Sequence[str], sep: str
) -> DataFrame:
    """Read unquoted delimited files with a header row into string columns.

    Missing and empty fields are null and extra fields are ignored. Files are split across tasks.
    """
    reader = spark.read.schema(build_string_schema(column_names))
    scan_df = reader.csv(path, header=True, sep=sep, quote="", lineSep="\n")
    return _strip_trailing_cr(scan_df, column_names)


def csv_record_format(escape: str = '"') -> RecordFormat:
    """Return the format of CSV records, which end at the first unquoted LF. Quotes only open at the start of a field."""
    escape_pattern = f"\\x{{{ord(escape):x}}}"
    quoted_text = (
        '(?:[^"]++|"")*+'
        if escape == '"'
        else f'(?:[^"{escape_pattern}]++|{escape_pattern}.?)*+'
    )
    field = f'(?:"{quoted_text}"|(?!"))[^,]*+'
    return RecordFormat(
        "\n",
        closes_first=lambda line: ~line.contains('"')
        | line.rlike(rf"(?s)\A{field}(?:,{field})*+\z"),
        closes_later=lambda line: line.contains('"')
        & line.rlike(rf'(?s)\A{quoted_text}"[^,]*+(?:,{field})*+\z'),
        is_blank=lambda line: line.isin("", "\r"),
    )


def strip_line_terminator(content: Column) -> Column:
    """Strip the trailing LF or CRLF from a :func:`csv_record_format` record, preserving all other bytes."""
    text = content.cast("string")
    terminator_length = (
        F.when(text.endswith("\r\n"), 2).when(text.endswith("\n"), 1).otherwise(0)
    )
    return F.substring(
        content, F.lit(1), F.octet_length(content) - terminator_length
    ).cast("string")


def _read_multiline_csv(
    reader: Reader, path: Paths, schema: StructType | str, named: bool, **options: str
) -> DataFrame:
    """Return the same rows as Spark's multiline CSV reader, with a leading ``file_name`` column if ``named``."""
    scan_df = (
        reader.schema(schema).options(header=True, multiLine=True, **options).csv(path)
    )
    columns = [source_file_name(), "*"] if named else ["*"]
    is_large = None if scan_df.isStreaming else build_large_file_filter(scan_df, path)
    if is_large is None:
        return scan_df.select(columns)

    spark = scan_df.sparkSession
    num_data_columns = len(scan_df.columns) - len(spark.read.text(path).columns[1:])
    data_schema = scan_df.schema[:num_data_columns]
    partition_schema = scan_df.schema[num_data_columns:]
    records_df = read_split_records(
        spark,
        path,
        csv_record_format(options["escape"]),
        is_large,
        partition_schema.fields,
    )
    raw = F.col("content").cast("string")
    text = strip_line_terminator(F.col("content"))
    if "lineSep" in options:
        text = F.when(raw.endswith("\r\n"), F.concat(text, F.lit("\r"))).otherwise(text)
    else:
        # When Spark detects CRLF line endings, it normalizes CRLF inside quoted fields to LF.
        text = F.when(
            raw.endswith("\r\n"), F.replace(text, F.lit("\r\n"), F.lit("\n"))
        ).otherwise(text)
    line_ending_error = F.raise_error(
        F.concat("file_name", F.lit(" must end its lines in LF or CRLF"))
    )
    data_df = records_df.filter(
        F.when(F.col("record_no") > 0, True).when(
            raw.rlike("\r[^\n]"), line_ending_error
        )
    )
    row = F.from_csv(text, data_schema.toDDL(), options | {"lineSep": "\n"})
    # Exploding a single-element array stops Catalyst from re-parsing the record for each column used in a filter.
    parsed_df = data_df.select(
        "file_name", "partition", F.explode(F.array(row)).alias("row")
    )
    parsed_df = parsed_df.select(
        *["file_name"] * named, "row.*", *["partition.*"] * bool(partition_schema)
    )
    return scan_df.filter(~is_large).select(columns).union(parsed_df)


def read_csv(
    spark: SparkSession,
    path: Paths,
    schema: StructType | str,
    escape: str = '"',
    keep_quoted_empty: bool = False,
) -> DataFrame:
    """Read multiline UTF-8 CSV with a header row. Large files are split across tasks.

    ``escape`` is the character that escapes a quote inside a quoted field. Empty fields are null, but with
    ``keep_quoted_empty`` a quoted empty field is read as an empty string.
    """
    null_value = _UNMATCHABLE_SENTINEL if keep_quoted_empty else ""
    return _read_multiline_csv(
        spark.read, path, schema, named=False, escape=escape, nullValue=null_value
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header of the CSV files in a directory, or an empty list if there are no files."""
    try:
        return spark.read.csv(
            path, header=True, multiLine=True, escape='"', recursiveFileLookup=True
        ).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []


def read_csv_records(
    reader: Reader, directory: str, column_names: Sequence[str]
) -> DataFrame:
    """Read quoted CSV into string columns, preserving line breaks inside quotes byte for byte.

    The result has ``file_name``, the given columns and ``malformed_record``: the raw text of a record with too
    few or too many fields, otherwise null. Empty lines are skipped. Batch reads split large files across tasks.
    """
    options = {
        "escape": '"',
        "lineSep": "\n",
        "columnNameOfCorruptRecord": MALFORMED_RECORD_COLUMN,
    }
    df = _read_multiline_csv(
        reader,
        directory,
        build_string_schema([*column_names, MALFORMED_RECORD_COLUMN]),
        named=True,
        **options,
    )
    is_empty_line = F.col(MALFORMED_RECORD_COLUMN).eqNullSafe("") & df[1].eqNullSafe(
        "\r"
    )
    return _strip_trailing_cr(df.filter(~is_empty_line), column_names[-1:])
