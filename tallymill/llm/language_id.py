"""Two-stage language identification: predict the family first, then the language within it.

Each stage is a one-vs-one ensemble of linear SVMs over hashed byte trigrams and words. A classifier
for two closely related languages is trained on only those two, so its weights focus on the features
that distinguish them. Each classifier is trained independently within one task, and prediction reads
each full text once, without a shuffle. Labels with no known family are clustered by text similarity.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.documents import sanitized_text
from tallymill.llm.language_families import FAMILY_BY_LANGUAGE, cluster_languages
from tallymill.llm.words import (
    chunk_slices,
    from_binary,
    hash_words,
    normalize_texts,
    find_run_offsets,
)
from tallymill.operators.layout import get_core_count
from tallymill.operators.ranking import top_k_per_group
from tallymill.sources.tables import create_local_df
from tallymill.workspace import materialize, scratch_scope

UNDETERMINED = "und"

FEATURE_BITS = 16
# The model is collected and broadcast. Above 512 classifiers, features use fewer hash bits to stay within this limit.
MODEL_BYTES = 128 << 20
CENTROID_BITS = 12
TEXTS_PER_TASK = 2_000

SVM_PENALTY = 2.0
TOLERANCE = 0.05
SNIPPET_WORDS = 4
# Sigmoid slope that gives a text on the SVM margin a confidence of 98%.
MARGIN_SLOPE = 4.0

_FAMILY_CLASSIFIER_KEY = ""
_LETTER_PATTERN = r"\p{L}"

SparseFeatureVector = tuple[np.ndarray, np.ndarray]


def _vectorize_texts(
    normalized_texts: list[bytes], bits: int
) -> Iterator[SparseFeatureVector]:
    """Yield a sparse unit vector per text: hashed feature indices and the square roots of their frequencies."""
    word_hashes = hash_words(normalized_texts)
    for row, text in enumerate(normalized_texts):
        padded = b" " + b" ".join(text.split()) + b"  "
        trigrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)) & 0xFFFFFF
        hashes = np.concatenate([trigrams, word_hashes.row(row).astype(np.uint32)])
        features = hashes * np.uint32(0x9E3779B1) >> (32 - bits)
        features.sort()
        offsets = find_run_offsets(features)
        frequencies = (offsets[1:] - offsets[:-1]).astype(np.float32) / max(
            len(features), 1
        )
        yield features[offsets[:-1]], np.sqrt(frequencies)


def _fit_linear_svm(
    vectors: list[SparseFeatureVector], labels: list[int], bits: int
) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced. The objective is strongly convex, so convergence is linear.
    """
    weights = np.zeros(1 << bits, np.float32)
    duals = [0.0] * len(labels)
    ridge = {
        label: labels.count(label) / (SVM_PENALTY * len(labels)) for label in (1, -1)
    }
    rng, max_step = np.random.default_rng(0), np.inf
    while max_step > TOLERANCE:
        max_step = 0.0
        for index in rng.permutation(len(labels)).tolist():
            (features, values), label = vectors[index], labels[index]
            gradient = (
                label * float(weights.take(features) @ values)
                - 1
                + ridge[label] * duals[index]
            )
            step = max(-duals[index], -gradient / (1 + ridge[label]))
            if step:
                duals[index] += step
                weights[features] += step * label * values
                max_step = max(max_step, abs(step))
    return weights


def _train_binary_classifier(examples: pa.Table, bits: int) -> pa.Table:
    """Train one binary SVM, augmenting the examples with a snippet of each text so it handles short inputs."""
    examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
    texts = examples["text"].combine_chunks()
    vectors = []
    for rows in chunk_slices(texts):
        normalized = normalize_texts(texts[rows])
        snippets = [
            b" ".join(words[len(words) // 2 :][:SNIPPET_WORDS])
            for words in map(bytes.split, normalized)
        ]
        vectors += [
            vector
            for pair in zip(
                _vectorize_texts(normalized, bits), _vectorize_texts(snippets, bits)
            )
            for vector in pair
        ]
    weights = _fit_linear_svm(
        vectors, np.repeat(examples["sign"].to_numpy(), 2).tolist(), bits
    )
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one ``weights`` column per pair of ``classes``, in ``combinations`` order."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def winner(self, vector: SparseFeatureVector) -> tuple[str, float]:
        """Return the class with the most pairwise votes, and a confidence based on its minimum margin.

        Ties are broken by the larger minimum margin, then by the name that sorts last. A zero margin
        counts as a vote for the first class of the pair.
        """
        features, values = vector
        margins = (values @ self.weights.take(features, axis=0)).tolist()
        votes = [0] * len(self.classes)
        min_margins = [np.inf] * len(self.classes)
        for (i, j), margin in zip(combinations(range(len(self.classes)), 2), margins):
            votes[i if margin >= 0 else j] += 1
            min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
                min_margins[j], -margin
            )
        _, margin, name = max(zip(votes, min_margins, self.classes))
        return name, (1 + np.tanh(MARGIN_SLOPE * margin / 2)) / 2


@dataclass(frozen=True)
class LanguageIdModel:
    """A hierarchical language classifier over features hashed to ``bits`` bits.

    ``tournaments`` holds the top-level family classifier and one language classifier per family, keyed by family.
    """

    tournaments: dict[str, OneVsOneClassifier]
    bits: int

    def predict(self, vector: SparseFeatureVector) -> tuple[str, str | None, float]:
        if not self.tournaments or not len(vector[0]):
            return UNDETERMINED, None, 0.0
        family, family_confidence = self.tournaments[_FAMILY_CLASSIFIER_KEY].winner(
            vector
        )
        language, language_confidence = self.tournaments[family].winner(vector)
        return language, family, family_confidence * language_confidence


def _sample_training_data(
    labelled: DataFrame, rows_per_language: int
) -> tuple[DataFrame, list[str]]:
    """Sample the distinct texts with the lowest hashes per language; return the sample and the sorted languages.

    Hashes are first bucketed by bit length. Only the lowest buckets, at most about twice the sample size, are
    then ranked, so the cost per task is independent of the language's size. Only the sampled texts are shuffled.
    """
    valid = labelled.select(
        "lang", sanitized_text().alias("text"), F.xxhash64("text").alias("draw")
    )
    valid = valid.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    bit_length = F.length(F.bin(F.col("draw").bitwiseXOR(-1 << 63)))
    hashes = materialize(valid.select("lang", "draw").distinct(), "draws").withColumn(
        "bits", bit_length
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("bits")
    ) - F.col("count")
    buckets = (
        hashes.groupBy("lang", "bits")
        .count()
        .withColumn("needed", preceding_count < rows_per_language)
        .filter("needed")
    )
    candidates = hashes.join(F.broadcast(buckets), ["lang", "bits"], "left_semi")
    sampled_hashes = top_k_per_group(
        candidates, ["lang"], ["draw"], rows_per_language, "place", ties=False
    )
    max_hashes = sorted(sampled_hashes.groupBy("lang").agg(F.max("draw")).collect())
    thresholds = F.broadcast(
        create_local_df(
            labelled.sparkSession, max_hashes, "lang string, last_draw bigint"
        )
    )
    sample = (
        valid.join(thresholds, "lang")
        .filter("draw <= last_draw")
        .dropDuplicates(["lang", "draw"])
    )
    return sample, [row.lang for row in max_hashes]


def _learn_families(sample: DataFrame, languages: list[str]) -> dict[str, str]:
    """Cluster ``languages``, which must be sorted, into families by their summed feature vectors."""

    def compute_centroid(examples: pa.Table) -> pa.Table:
        texts = examples.sort_by("draw")["text"].combine_chunks()
        total = np.zeros(1 << CENTROID_BITS, np.float32)
        for rows in chunk_slices(texts):
            for features, values in _vectorize_texts(
                normalize_texts(texts[rows]), CENTROID_BITS
            ):
                total[features] += values
        return pa.table({"lang": examples["lang"][:1], "centroid": [total.tobytes()]})

    by_language = sample.filter(F.col("lang").isin(languages)).groupBy("lang")
    centroids = (
        by_language.applyInArrow(compute_centroid, "lang string, centroid binary")
        .toArrow()
        .sort_by("lang")
    )
    return cluster_languages(
        languages,
        from_binary(centroids["centroid"], np.float32).values.reshape(
            len(languages), -1
        ),
    )


@scratch_scope()
def fit_language_model(
    labelled: DataFrame,
    rows_per_language: int = 1000,
    families: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageIdModel:
    """Train on the ``text`` and ``lang`` columns, using at most ``rows_per_language`` full texts per language.

    Rows with no label or no letters are ignored, and texts are deduplicated per language. Any number of labels
    is supported; those missing from ``families`` are clustered into families of their own. Training is
    deterministic for a given set of rows.
    """
    spark = labelled.sparkSession
    sample, languages = _sample_training_data(labelled, rows_per_language)
    if unmapped_languages := [
        language for language in languages if not families.get(language)
    ]:
        sample = materialize(sample, "sample")
        families = {**families, **_learn_families(sample, unmapped_languages)}
    hierarchy: dict[str, dict[str, list[str]]] = {}
    for language in languages:
        hierarchy.setdefault(_FAMILY_CLASSIFIER_KEY, {}).setdefault(
            families[language], []
        ).append(language)
        hierarchy.setdefault(families[language], {})[language] = [language]
    class_pairs = [
        (name, pair)
        for name, classes in hierarchy.items()
        for pair in combinations(classes.values(), 2)
    ]
    bits = min(
        FEATURE_BITS, (MODEL_BYTES // (4 * len(class_pairs) or 1)).bit_length() - 1
    )

    assignments = [
        (svm_id, language, label)
        for svm_id, (_, pair) in enumerate(class_pairs)
        for label, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    examples = sample.join(
        create_local_df(spark, assignments, "machine int, lang string, sign int"),
        "lang",
    )
    num_tasks = max(
        min(len(class_pairs), len(assignments) * rows_per_language // TEXTS_PER_TASK),
        get_core_count(spark),
    )
    by_svm = examples.repartition(num_tasks, "machine").groupBy("machine")
    trained = by_svm.applyInArrow(
        lambda rows: _train_binary_classifier(rows, bits), "machine int, weights binary"
    )
    weights = from_binary(
        trained.toArrow().sort_by("machine")["weights"], np.float32
    ).values
    weights = weights.reshape(len(class_pairs), 1 << bits)
    classifiers = {
        name: OneVsOneClassifier(
            tuple(classes),
            weights[
                [name == classifier_name for classifier_name, _ in class_pairs]
            ].T.copy(),
        )
        for name, classes in hierarchy.items()
    }
    return LanguageIdModel(classifiers, bits)


def predict_language(text: Column, model: LanguageIdModel) -> Column:
    """Return a ``(lang, family, score)`` struct predicted from each full text, with a score from 0 to 1.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model had
    no training data. A score near 0.25 means that both stages were at chance level.
    """
    prediction_type = pa.struct(
        [("lang", pa.string()), ("family", pa.string()), ("score", pa.float64())]
    )

    @F.arrow_udf("lang string, family string, score double")
    def identify_language(texts: pa.Array) -> pa.Array:
        chunks = (normalize_texts(texts[rows]) for rows in chunk_slices(texts))
        return pa.array(
            [
                model.predict(vector)
                for chunk in chunks
                for vector in _vectorize_texts(chunk, model.bits)
            ],
            prediction_type,
        )

    return identify_language(
        F.when(text.rlike(_LETTER_PATTERN), F.make_valid_utf8(text))
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageIdModel, min_score: float = 0.4
) -> DataFrame:
    """Keep the rows whose language score is at least ``min_score``, preserving all columns.

    Any positive ``min_score`` drops the rows whose language is undetermined.
    """
    return documents.filter(predict_language(F.col("text"), model).score >= min_score)
