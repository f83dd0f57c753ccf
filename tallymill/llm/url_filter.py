"""Filter pages by URL, using a small set of site rules and a blocklist of any size.

The canonical blocklist URLs are indexed in a blocked Bloom filter. Each page probes one block, and
only the possible hits are shuffled, pre-aggregated by URL. A hash join with the blocklist
then removes the false positives. Only built-in Spark expressions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.urls import canonical_url, extract_host, extract_path
from tallymill.operators.layout import fits_broadcast
from tallymill.operators.skew import salted_join
from tallymill.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Number of 64-bit words per block (one cache line). Each URL sets one bit in every word of its block.
BLOCK_WORDS = 8
# The filter is broadcast, so it is capped at 64 MB. A larger blocklist only raises the false positive rate.
MAX_BLOCKS = 1 << 20

_WORD_COLUMNS = [f"word{index}" for index in range(BLOCK_WORDS)]


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase ``host`` and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"a rule needs a host, and {ALLOW!r} or {BLOCK!r} as its verdict"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlList:
    """Distinct canonical ``urls`` and their Bloom filter. Only non-empty ``blocks`` are stored, out of ``block_count``."""

    urls: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, raw_urls: DataFrame, bits_per_url: float = 16) -> "UrlList":
        """Index the ``url`` column. At 16 bits per URL, the false positive rate is about 0.1%.

        URLs are deduplicated, and those without a canonical form are ignored.
        """
        urls = raw_urls.select(
            canonical_url(F.col("url")).alias("canonical_url")
        ).distinct()
        urls = materialize(urls, "listed-urls").dropna()
        block_count = min(
            max(math.ceil(urls.count() * bits_per_url / (64 * BLOCK_WORDS)), 1),
            MAX_BLOCKS,
        )
        word_aggs = (
            F.bit_or(bit).alias(name) for name, bit in zip(_WORD_COLUMNS, _bloom_bits())
        )
        return cls(
            urls,
            materialize(
                urls.groupBy(_bloom_block_index(block_count)).agg(*word_aggs),
                "url-filter",
            ),
            block_count,
        )

    def probe(self, rows: DataFrame) -> DataFrame:
        """Add a ``possible`` column that is true where ``canonical_url`` passes the Bloom filter, without a shuffle."""
        probed = rows.select("*", _bloom_block_index(self.block_count)).join(
            F.broadcast(self.blocks), "block", "left"
        )
        all_bits_set = reduce(
            and_,
            (
                F.col(name).bitwiseAND(bit) != 0
                for name, bit in zip(_WORD_COLUMNS, _bloom_bits())
            ),
        )
        return probed.select(
            *rows.columns, all_bits_set.eqNullSafe(True).alias("possible")
        )

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return ``(canonical_url, count)`` for each URL in this list that occurs in ``rows``."""
        possible_hits = (
            self.probe(rows.select("canonical_url"))
            .filter("possible")
            .groupBy("canonical_url")
            .count()
        )
        return self.urls.join(
            materialize(possible_hits, "possible-hits").hint("shuffle_hash"),
            "canonical_url",
        )


def _bloom_block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64("canonical_url"), F.lit(block_count)).alias("block")


def _bloom_bits() -> list[Column]:
    """Return a URL's single-bit mask for each word of its block, each derived from six bits of a second hash."""
    shifted_hashes = (
        F.shiftright(F.xxhash64(F.lit(1), "canonical_url"), 6 * index)
        for index in range(BLOCK_WORDS)
    )
    return [
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), shifted.bitwiseAND(63).cast("int")
        )
        for shifted in shifted_hashes
    ]


def _best_matching_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority rule matching the ``host`` and ``path`` columns."""
    best_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        best_rule = best_rule.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return best_rule


def classify_urls(
    pages: DataFrame, blocklist: UrlList, rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return ``(page, host, path, rule, verdict, canonical_url, listed)`` for every row of a stored table.

    ``pages`` must have ``page_id`` and ``url``. ``page`` holds the whole row as a struct, so other columns can have
    any name. The longest matching rule determines the verdict; ties go to the longer host, then to the blocking
    rule. If no rule matches, a page is blocked when it is on the blocklist (``listed``). A URL that is null
    or has no ``://`` matches neither a rule nor the blocklist, so it is allowed. Duplicate rows are
    preserved, null ids are treated like any other id, and an empty blocklist blocks nothing.
    """
    rows = pages.select(
        F.struct("*").alias("page"), canonical_url(F.col("url")).alias("canonical_url")
    )
    hits = materialize(blocklist.hits(rows), "listed-pages")

    def join_hits(df: DataFrame) -> DataFrame:
        return salted_join(
            df, hits, ["canonical_url"], "count", F.col("page.page_id"), "left"
        )

    if fits_broadcast(hits):
        joined = join_hits(rows)
    else:
        probed = blocklist.probe(rows)
        joined = join_hits(probed.filter("possible")).unionByName(
            probed.filter("NOT possible"), allowMissingColumns=True
        )
    url = F.col("page.url")
    is_listed = F.isnotnull("count")
    rule = _best_matching_rule(rules)
    return joined.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).select(
        "page",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "canonical_url",
        is_listed.alias("listed"),
    )


def filter_blocked_urls(
    pages: DataFrame, blocklist: UrlList, rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, with their original columns."""
    return (
        classify_urls(pages, blocklist, rules)
        .filter(F.col("verdict") == ALLOW)
        .select("page.*")
    )
