"""String formatting for report lines and date keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_key(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def month_key(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(day_key(timestamp), 1, 7)


def join_fields(separator: str, *fields: Column | str, null: str = "") -> Column:
    """Join fields into a delimited line, replacing nulls with the ``null`` argument rather than skipping them."""
    columns = (F.col(field) if isinstance(field, str) else field for field in fields)
    return F.concat_ws(
        separator,
        *(F.coalesce(column.cast("string"), F.lit(null)) for column in columns)
    )


def format_percent(count: Column, total: Column) -> Column:
    """Format ``count`` as a percentage of ``total``, such as ``12.35%``.

    Uses decimal arithmetic because floating-point error can round an exact half in either direction.
    """
    percent = count.cast("decimal(19,0)") * 100 / total.cast("decimal(19,0)")
    return F.concat(percent.cast("decimal(24,2)").cast("string"), F.lit("%"))


def to_json_line(*columns: str) -> Column:
    """Serialize the named columns as one line of JSON, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
