"""Time series in wide format, with one column per time slot: ``ts1``, ``ts2`` and so on.

Expressions over hundreds of slots are built as SQL strings so they reach Spark in a single call.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 20
SLOTS_PER_HOUR = 3
SLOTS_PER_DAY = 72


def get_slot_columns(columns: Sequence[str]) -> list[str]:
    """Return the slot columns in time order; raise ``ValueError`` if there are none or the numbering has gaps."""
    slots = {
        int(name[2:]): name for name in columns if re.fullmatch(r"(?i)ts[0-9]+", name)
    }
    if not slots or sorted(slots) != list(range(1, len(slots) + 1)):
        raise ValueError("slot columns must be named ts1, ts2, ... without gaps")
    return [slots[number] for number in sorted(slots)]


def _split_into_buckets(slots: Sequence[str], bucket_size: int) -> list[Sequence[str]]:
    if bucket_size < 1 or len(slots) % bucket_size:
        raise ValueError(f"{len(slots)} slots do not fill buckets of {bucket_size}")
    return [
        slots[start : start + bucket_size]
        for start in range(0, len(slots), bucket_size)
    ]


def _mean_sql(bucket: Sequence[str]) -> str:
    return f"({' + '.join(bucket)}) / {len(bucket)}"


def slot_array(slots: Sequence[str]) -> Column:
    """Combine the slot columns into a single array column."""
    return F.expr(f"array({', '.join(slots)})")


def bucket_means(slots: Sequence[str], bucket_size: int) -> list[Column]:
    """Return the mean of each bucket of ``bucket_size`` consecutive slots, or null if any of its slots is null."""
    return [
        F.expr(_mean_sql(bucket)) for bucket in _split_into_buckets(slots, bucket_size)
    ]


def observed_bucket_means(slots: Sequence[str], bucket_size: int) -> list[Column]:
    """Like :func:`bucket_means`, but also null if any slot in the bucket is negative (not yet observed)."""
    return [
        F.expr(
            f"if({' and '.join(f'{slot} >= 0' for slot in bucket)}, {_mean_sql(bucket)}, null)"
        )
        for bucket in _split_into_buckets(slots, bucket_size)
    ]


def first_slot_reaching(slots: Sequence[str], threshold: Column | float) -> Column:
    """Return the 1-based index of the first slot at or above ``threshold``, or null if there is none."""
    meets_threshold = F.transform(slot_array(slots), lambda value: value >= threshold)
    return F.nullif(F.array_position(meets_threshold, True), F.lit(0)).cast("int")
