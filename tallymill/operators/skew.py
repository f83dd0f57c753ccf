"""Skew-aware equi-joins that split hot keys across tasks and return the same rows as a plain join.

The broadcast list of hot keys is capped at ``HOT_KEY_LIMIT`` entries. Any key beyond the cap is
joined normally and accounts for less than ``1 / HOT_KEY_LIMIT`` of the work.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.layout import fits_broadcast, get_shuffle_partitions
from tallymill.workspace import materialize

HOT_KEY_LIMIT = 20_000
ROWS_PER_SALT = 200_000
TILE_SIDE = 512

TILE_COLUMNS = ["_tile_row", "_tile_column"]


def assign_salt(salt_by: Column | str, salt_count_col: str) -> Column:
    """Hash ``salt_by`` into one of ``salt_count_col`` salts, treating a null count as one.

    The salt is deterministic, so a retried task sends every row to the same partition.
    """
    return F.pmod(F.xxhash64(salt_by), F.coalesce(salt_count_col, F.lit(1))).cast("int")


def explode_salts(salt_count_col: str) -> Column:
    """Generate one row for each of ``salt_count_col`` salts, treating a null count as one."""
    return F.explode(
        F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)).cast("int") - 1)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    size: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` many-to-one to a ``lookup`` with unique keys; ``how`` is inner or left.

    The lookup's ``size`` column holds the approximate row count of each key. The rows of a hot key
    are salted by ``salt_by``, and its lookup row is replicated for each salt. A lookup that is small
    enough is broadcast instead.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return _join_salted(
        rows, lookup, lookup.select(*keys, F.col(size).alias("count")), salt_by, how
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner :func:`salted_join` against a lookup with no per-key counts or with duplicate keys.

    Key counts come from ``counted``, a cheaper table, if given. Otherwise they come from ``rows``,
    which is then scanned twice.
    """
    key_counts = (rows if counted is None else counted).groupBy(*keys).count()
    return _join_salted(rows, lookup, key_counts, salt_by, "inner")


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    salt_by: Column | str,
    how: str,
) -> DataFrame:
    keys = key_counts.drop("count").columns
    hot_keys = key_counts.filter(F.col("count") > ROWS_PER_SALT).orderBy(
        F.desc("count"), *keys
    )
    hot_keys = hot_keys.limit(HOT_KEY_LIMIT).select(
        *keys, F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    left = add_salt(rows, assign_salt(salt_by, "_salts"))
    right = add_salt(lookup, explode_salts("_salts"))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    tile_shape: tuple[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_COLUMNS`` to both inputs so that each matching row pair shares exactly one tile.

    A tile holds about ``tile_shape`` left and right rows, assigned by hashing the two id columns.
    Only rows whose key spans several tiles are replicated. Both inputs are scanned twice.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    tagged_keys = left.select(key_hash, F.lit(True).alias("_left")).union(
        right.select(key_hash, F.lit(False))
    )
    grid = tagged_keys.groupBy("_key").agg(
        F.ceil(F.count_if("_left") / tile_shape[0]).alias("_rows"),
        F.ceil(F.count_if(~F.col("_left")) / tile_shape[1]).alias("_columns"),
    )
    grid = grid.withColumns(
        {name: F.greatest(name, F.lit(1)) for name in ("_rows", "_columns")}
    )
    tile_count = F.col("_rows") * F.col("_columns")
    hot_keys = (
        grid.filter(tile_count > 1)
        .orderBy(tile_count.desc(), "_key")
        .limit(HOT_KEY_LIMIT)
    )

    def add_tile_columns(df: DataFrame, *coords: Column) -> DataFrame:
        with_grid = df.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
        return with_grid.select(
            *df.columns,
            *(coord.alias(name) for coord, name in zip(coords, TILE_COLUMNS)),
        )

    return (
        add_tile_columns(
            left, assign_salt(left_id, "_rows"), explode_salts("_columns")
        ),
        add_tile_columns(
            right, explode_salts("_rows"), assign_salt(right_id, "_columns")
        ),
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two DataFrames that may both have duplicate keys.

    The skew of such a join is in its output, which adaptive query execution cannot detect. The
    matches of a hot key are therefore split into tiles, and each tile is a separate join key.
    """
    tile_shape = (TILE_SIDE, TILE_SIDE)
    return _join_tiles(
        *assign_tiles(left, right, keys, left_id, right_id, tile_shape), keys
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Use a broadcast join if the stored size of ``right`` allows, otherwise a :func:`tiled_join`."""
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys))
    return tiled_join(left, right, keys, left_id, right_id)


def tiled_self_join(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return the ``keys`` and the ids ``first < second`` of every pair of rows with the same key.

    Rows are first counted by key hash. Those with a unique key, usually nearly all, are dropped
    before the self-join, and the counts split hot keys into tiles as in :func:`tiled_join`.
    """
    keyed = rows.select(F.xxhash64(*keys).alias("_key"), *keys, id_col)
    duplicate_keys = materialize(
        keyed.groupBy("_key").count().filter(F.col("count") > 1), "shared-keys"
    )
    matched_rows = salted_join(keyed, duplicate_keys, ["_key"], "count", id_col)
    return tiled_self_join_with_sizes(
        matched_rows, ["_key", *keys], id_col, "count"
    ).drop("_key")


def tiled_self_join_with_sizes(
    rows: DataFrame, keys: Sequence[str], id_col: str, size: str
) -> DataFrame:
    """Run :func:`tiled_self_join` using the precomputed per-key row counts in the ``size`` column."""
    rows = rows.withColumn("_tiles", F.ceil(F.col(size) / TILE_SIDE))
    salt = assign_salt(id_col, "_tiles")
    all_salts = explode_salts("_tiles")
    left = rows.select(*keys, id_col, salt, all_salts).toDF(
        *keys, "first", *TILE_COLUMNS
    )
    right = rows.select(*keys, id_col, all_salts, salt).toDF(
        *keys, "second", *TILE_COLUMNS
    )
    # The grid is symmetric, so only the tiles on and above its diagonal are joined.
    tile_row, tile_col = map(F.col, TILE_COLUMNS)
    left = left.filter(tile_row <= tile_col).withColumn("_above", tile_row < tile_col)
    joined = _join_tiles(left, right.filter(tile_row <= tile_col), keys)
    unique_pairs = joined.filter(F.col("_above") | (F.col("first") < F.col("second")))
    return unique_pairs.select(
        *keys,
        F.least("first", "second").alias("first"),
        F.greatest("first", "second").alias("second"),
    )


def _join_tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    join_keys = [*keys, *TILE_COLUMNS]
    # A fixed partition count keeps small inputs with large outputs from being coalesced, and the
    # hint keeps Spark from broadcasting a side based on a size estimate that ignores exploded arrays.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    left, right = (df.repartition(num_partitions, *join_keys) for df in (left, right))
    return left.join(right.hint("merge"), join_keys).drop(*TILE_COLUMNS)
