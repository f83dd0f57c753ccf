"""License detection using MinHash LSH over sliding windows, built on native Spark expressions.

Texts and templates are tokenized into shingles of three lowercase alphanumeric words. Templates of
up to ``scale`` shingles (a power of two) are searched for in windows of size ``1.5 * scale`` with a
stride of ``scale / 2``, so every template-length passage is fully contained in some window.

A window's MinHash signature covers only the shingles that occur in some template of the same scale.
Other shingles cannot contribute to containment, and dropping them leaves most windows empty, with no
further cost. The containment threshold gives a lower bound on the Jaccard similarity between a matching
window and its template, which determines the number of bands needed for the target recall. Each
candidate pair is then verified by exact containment.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.arrays import sorted_distinct
from tallymill.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_by_document,
    select_keyed_texts,
)
from tallymill.llm.license_templates import (
    DECLARATION,
    DEFAULT_TEMPLATES,
    NOTICE,
    RESERVATION,
    PLACEHOLDER_PATTERN,
    LicenseTemplate,
)
from tallymill.operators.skew import salted_join
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
WINDOW_STRIDES = 3
# Limits the size of the broadcast template tables. All SPDX license texts combined fit well within it.
MAX_TEMPLATE_CHARACTERS = 8_000_000
MAX_TEMPLATES = 10_000

_TEMPLATE_COLUMNS = ["license", "kind", "template"]


def min_bands_for_recall(min_similarity: float, recall: float) -> int:
    """Return the fewest LSH bands for sets of the given Jaccard similarity to collide with probability ``recall``."""
    return math.ceil(math.log1p(-recall) / math.log1p(-(min_similarity**ROWS_PER_BAND)))


def _explode_shingles(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one ``(*keys, position, shingle)`` row per word n-gram."""
    tokenized = texts.select(
        *keys,
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0).alias(
            "words"
        ),
    )
    num_shingles = F.greatest(F.size("words") - (SHINGLE_WORDS - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice("words", offset + 1, num_shingles) for offset in range(SHINGLE_WORDS))
    )
    exploded = tokenized.select(*keys, F.posexplode(ngrams).alias("position", "run"))
    words = (F.col("run")[str(index)] for index in range(SHINGLE_WORDS))
    return exploded.select(*keys, "position", F.concat_ws(" ", *words).alias("shingle"))


def _build_template_shingle_sets(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    """Return ``(template, license, kind, scale, wanted, needed)`` for each template.

    ``wanted`` is the template's shingle set, and ``needed`` is the number of those shingles required for a match.
    """
    if (
        len(templates) > MAX_TEMPLATES
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            "the templates are too large to broadcast; scan for them in several parts"
        )
    rows = [
        (template_id, template.license, template.kind, part)
        for template_id, template in enumerate(templates)
        for part in re.split(PLACEHOLDER_PATTERN, template.text)
    ]
    template_parts = create_local_df(
        spark, rows, "template int, license string, kind string, text string"
    )
    scale = F.pow(2, F.ceil(F.log2(F.greatest(F.count("*"), F.lit(2))))).cast("int")
    template_sets = _explode_shingles(template_parts, _TEMPLATE_COLUMNS).groupBy(
        _TEMPLATE_COLUMNS
    )
    template_sets = template_sets.agg(
        scale.alias("scale"), F.collect_set("shingle").alias("wanted")
    )
    threshold = F.when(F.col("kind") == NOTICE, min_containment).otherwise(1.0)
    return materialize(
        template_sets.withColumn(
            "needed", F.ceil(F.round(F.size("wanted") * threshold, 6))
        ),
        "templates",
    )


def _explode_band_keys(shingles_col: str, num_bands: int) -> Column:
    """Explode a shingle set into one ``band_key`` row per band of its MinHash signature."""

    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform(shingles_col, lambda shingle: F.xxhash64(shingle, seed))
        )

    def band_key(band: Column) -> Column:
        return F.xxhash64(
            band,
            *(min_hash(band * ROWS_PER_BAND + row) for row in range(ROWS_PER_BAND)),
        )

    return F.explode(
        F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), band_key)
    ).alias("band_key")


def _find_candidate_windows(texts: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Return the windows that contain enough template shingles for a possible match.

    ``hits`` lists those shingles with their positions, and ``held`` is the same shingles sorted and deduplicated.
    """
    vocabulary = template_sets.select(
        "scale", F.explode("wanted").alias("shingle"), "needed"
    )
    vocabulary = vocabulary.groupBy("scale", "shingle").agg(
        F.min("needed").alias("needed")
    )
    last_window = F.floor(F.col("position") / (F.col("scale") / 2))
    hits = _explode_shingles(texts, DOCUMENT_KEY_COLUMNS).join(
        F.broadcast(vocabulary), "shingle"
    )
    windows = hits.withColumn(
        "window", F.explode(F.sequence(last_window - (WINDOW_STRIDES - 1), last_window))
    )
    windows = windows.groupBy(*DOCUMENT_KEY_COLUMNS, "scale", "window").agg(
        F.collect_set(F.struct("position", "shingle")).alias("hits"),
        F.min("needed").alias("needed"),
    )
    windows = windows.withColumn("held", F.sort_array(F.array_distinct("hits.shingle")))
    return windows.filter(F.size("held") >= F.col("needed")).drop("window", "needed")


def _match_templates(
    windows: DataFrame, template_sets: DataFrame, recall: float
) -> DataFrame:
    """Match windows to templates, returning ``(scale, held, count, contained)``.

    Windows are deduplicated by shingle set, so each set is hashed and verified only once.
    """
    window_size = F.col("scale") / 2 * WINDOW_STRIDES
    min_similarity = template_sets.agg(
        F.min(
            template_sets.needed
            / (window_size + F.size("wanted") - template_sets.needed)
        )
    ).first()[0]
    num_bands = min_bands_for_recall(min_similarity, recall) if min_similarity else 1
    lsh_index = template_sets.select(
        "scale", "template", _explode_band_keys("wanted", num_bands)
    )
    probes = (
        windows.groupBy("scale", "held")
        .count()
        .select("*", _explode_band_keys("held", num_bands))
    )
    candidates = (
        probes.join(F.broadcast(lsh_index), ["scale", "band_key"])
        .drop("band_key")
        .distinct()
    )
    pairs = candidates.join(F.broadcast(template_sets.drop("scale")), "template")
    pairs = pairs.withColumn("common", F.array_intersect("held", "wanted"))
    containment = (F.size("common") / F.size("wanted")).alias("containment")
    verified = pairs.filter(F.size("common") >= F.col("needed")).groupBy(
        "scale", "held", "count"
    )
    return verified.agg(
        F.collect_list(F.struct(*_TEMPLATE_COLUMNS, containment, "common")).alias(
            "contained"
        )
    )


def _select_best_matches(matched_windows: DataFrame) -> DataFrame:
    """Return ``(doc_id, doc_key, matches)`` with the best match per template, breaking ties by earliest position.

    A match is suppressed if a higher-scoring match of another license or kind overlaps most of it.
    """

    def get_positions(shingle: Column) -> Column:
        return F.filter("hits", lambda hit: hit.shingle == shingle).position

    # A match is the earliest span that covers all its shingles, even if some occur again later in the window.
    last_position = F.array_max(
        F.transform("common", lambda shingle: F.array_min(get_positions(shingle)))
    )
    nearest_positions = F.transform(
        "common",
        lambda shingle: F.array_max(
            F.filter(get_positions(shingle), lambda pos: pos <= F.col("last"))
        ),
    )
    sort_key = F.struct(
        "containment",
        F.size("common").alias("shingles"),
        (-F.array_min(nearest_positions)).alias("earliness"),
        (F.col("last") + SHINGLE_WORDS).alias("end_word"),
    )
    candidates = matched_windows.select(
        *DOCUMENT_KEY_COLUMNS, "hits", F.inline("contained")
    ).withColumn("last", last_position)
    best_matches = candidates.groupBy(*DOCUMENT_KEY_COLUMNS, *_TEMPLATE_COLUMNS).agg(
        F.max(sort_key).alias("merit")
    )
    first_word = (-F.col("merit.earliness")).alias("first_word")
    match = F.struct(
        first_word,
        "merit.end_word",
        *_TEMPLATE_COLUMNS,
        "merit.containment",
        "merit.shingles",
    )
    doc_matches = best_matches.groupBy(DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    def score(match: Column) -> Column:
        """Return the number of matched template shingles minus the number of missing ones."""
        return 2 * match.shingles - F.round(match.shingles / match.containment)

    def suppresses(other: Column, match: Column) -> Column:
        overlap = F.least(other.end_word, match.end_word) - F.greatest(
            other.first_word, match.first_word
        )
        differs = (other.license != match.license) | (other.kind != match.kind)
        return (
            differs
            & (score(other) > score(match))
            & (2 * overlap > match.end_word - match.first_word)
        )

    filtered_matches = F.filter(
        "matches",
        lambda match: ~F.exists("matches", lambda other: suppresses(other, match)),
    )
    return doc_matches.withColumn("matches", filtered_matches)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return ``(doc_id, licenses, mentions, matches)`` for every row, with empty arrays if nothing is found.

    ``licenses`` lists the licenses applied by a notice or declaration, falling back to any reservation of rights.
    ``mentions`` lists the other licenses named in the text, such as those a license declares itself compatible with.

    A notice matches if a single window contains at least ``min_containment`` of its distinct shingles; other
    templates require all of theirs. Each such window is found with a probability of at least ``recall``. Texts
    and templates shorter than three words never match. Each match is a struct ``(first_word, end_word, license,
    kind, template, containment, shingles)``, where ``template`` is an index into ``templates``. A match is dropped
    if a better match of another license or kind overlaps most of it, as happens with the notices for two versions
    of the same license. Tied matches are both kept.
    """
    if not (0 < min_containment <= 1 and 0 < recall < 1):
        raise ValueError("min_containment must be in (0, 1] and recall in (0, 1)")
    texts = select_keyed_texts(documents)
    template_sets = _build_template_shingle_sets(
        documents.sparkSession, templates, min_containment
    )
    windows = materialize(_find_candidate_windows(texts, template_sets), "windows")
    template_matches = materialize(
        _match_templates(windows, template_sets, recall), "contained"
    )
    matches = _select_best_matches(
        salted_join(windows, template_matches, ["scale", "held"], "count", "doc_key")
    )
    matches_or_empty = F.coalesce("matches", F.array())

    def get_licenses_by_kind(*kinds: str) -> Column:
        return sorted_distinct(
            F.filter(matches_or_empty, lambda match: match.kind.isin(*kinds)).license
        )

    granted = get_licenses_by_kind(NOTICE, DECLARATION)
    applied = F.when(F.size(granted) > 0, granted).otherwise(
        get_licenses_by_kind(RESERVATION)
    )
    mentions = F.array_except(sorted_distinct(matches_or_empty.license), applied)
    return join_by_document(texts.select(DOCUMENT_KEY_COLUMNS), matches).select(
        "doc_id",
        applied.alias("licenses"),
        mentions.alias("mentions"),
        matches_or_empty.alias("matches"),
    )
