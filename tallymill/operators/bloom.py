"""Blocked Bloom filters, built and probed with native Spark expressions.

A key hashes to one block and to three of that block's fifteen cells. Cells are spaced four bits apart,
which leaves room to use them as counters; the final filter interleaves four blocks in a 64-bit word.

A filter only determines which rows are shuffled and never affects results. It is folded to at most
``MAX_WORDS`` words (128 MB), which caps the broadcast size and suits about 130 million keys. Beyond that,
the false positive rate rises. A nearly saturated filter is not broadcast, and every row is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.workspace import materialize

MAX_WORDS = 1 << 24
PAGE_WORDS = 32
# With this many of a word's 60 cells set, the false positive rate is about 50%.
FULL_WORD = 48


def _shift_left(value: Column, num_bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("bigint"), num_bits.cast("int"))


def get_block_index(key: Column, num_blocks: int) -> Column:
    """Hash the key to a block index in ``[0, num_blocks)``."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def get_cell_offsets(key: Column) -> Column:
    """Return a bitmask with the low bit set for each of the key's three cells, one per third of a block."""
    first, second, third = (
        _shift_left(
            F.lit(1),
            4 * (5 * segment + F.pmod(F.xxhash64(key, F.lit(segment)), F.lit(5))),
        )
        for segment in range(3)
    )
    return first + second + third


def block_count(keys: int) -> int:
    """Return a block count of at least one per key, rounded up to a power of two so the filter can be folded."""
    return max(4 * PAGE_WORDS, 1 << keys.bit_length())


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit keys that allows false positives but no false negatives."""

    pages: DataFrame | None
    blocks: int

    @classmethod
    def of_keys(cls, rows: DataFrame, key: Column) -> "BloomFilter":
        """Build a filter from every key in ``rows``. The input is scanned twice: to count it, then to build."""
        num_blocks = block_count(rows.count())
        keys = rows.select(key.alias("key"))
        return cls.of_blocks(
            keys.select(
                get_block_index(keys.key, num_blocks), get_cell_offsets(keys.key)
            ),
            num_blocks,
        )

    @classmethod
    def of_blocks(cls, masks_df: DataFrame, num_blocks: int) -> "BloomFilter":
        """Build a filter from the ``(block, cells)`` bitmasks in ``masks_df``."""
        num_blocks = min(num_blocks, 4 * MAX_WORDS)
        block_index = F.col("block") % num_blocks
        words_df = (
            masks_df.toDF("block", "cells")
            .groupBy(F.shiftright(block_index, 2).alias("word"))
            .agg(F.bit_or(_shift_left(F.col("cells"), block_index % 4)).alias("bits"))
        )
        sparse_pages_df = words_df.groupBy(
            F.floor(words_df.word / PAGE_WORDS).alias("_page")
        ).agg(
            F.map_from_entries(
                F.collect_list(F.struct(words_df.word % PAGE_WORDS, "bits"))
            ).alias("bits")
        )
        offsets = F.sequence(F.lit(0), F.lit(PAGE_WORDS - 1))
        dense_words = F.transform(
            offsets,
            lambda offset: F.coalesce(F.try_element_at("bits", offset), F.lit(0)),
        )
        pages_df = materialize(
            sparse_pages_df.select("_page", dense_words.alias("_words")), "bloom"
        )
        bit_count_df = pages_df.select(F.explode("_words")).agg(
            F.sum(F.bit_count("col"))
        )
        is_saturated = (
            num_blocks == 4 * MAX_WORDS
            and (bit_count_df.first()[0] or 0) > FULL_WORD * MAX_WORDS
        )
        return cls(None if is_saturated else pages_df, num_blocks)

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key is definitely absent and possibly present, without a shuffle."""
        if self.pages is None:
            return rows.limit(0), rows
        block_index = get_block_index(key, self.blocks)
        word_index = F.shiftright(block_index, 2)
        paged_df = rows.withColumn("_page", F.floor(word_index / PAGE_WORDS))
        paged_df = paged_df.join(F.broadcast(self.pages), "_page", "left")
        mask = _shift_left(get_cell_offsets(key), block_index % 4)
        stored_bits = F.get("_words", (word_index % PAGE_WORDS).cast("int"))
        might_contain = stored_bits.bitwiseAND(mask).eqNullSafe(mask)
        return paged_df.filter(~might_contain).drop("_page", "_words"), paged_df.filter(
            might_contain
        ).drop("_page", "_words")
