"""Test language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import language_id
from tests.helpers import assert_same_rows
from tests.llm.corpus import assert_columns_preserved, documents

SCHEMA = "lang string, text string"

# Languages in the same family share all but one of their syllables.
NORTHERN = "sk en det or va li"
SOUTHERN = "ra do mi ta lu es"
SYLLABLES = {
    "da": f"{NORTHERN} øj",
    "nb": f"{NORTHERN} øy",
    "sv": f"{NORTHERN} ök",
    "es": f"{SOUTHERN} ción",
    "pt": f"{SOUTHERN} ção",
    "zh": "山 水 人 天 地",
}


def texts(seed, count):
    rng = random.Random(seed)
    return [
        (
            language,
            " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(15)),
        )
        for language, syllables in SYLLABLES.items()
        for _ in range(count)
    ]


def collect_predictions(spark, rows, model):
    prediction_col = language_id.predict_language(F.col("text"), model).alias("guess")
    predictions_df = documents(spark, rows, SCHEMA).select(
        F.col("lang").alias("label"), prediction_col
    )
    return predictions_df.select("label", "guess.*").collect()


@pytest.fixture(scope="module")
def training():
    return (
        texts(1, 60)
        + texts(1, 1)[:1] * 300
        + [(None, "no label"), ("xx", None), ("xx", "123")]
    )


@pytest.fixture(scope="module")
def model(spark, training):
    return language_id.fit_language_model(
        documents(spark, training, SCHEMA), rows_per_language=40
    )


def test_fits_svms_between_families_and_within_each_family(model):
    svm_counts = {
        classifier.classes: classifier.weights.shape[1]
        for classifier in model.tournaments.values()
    }
    assert svm_counts == {
        ("germanic", "romance", "zh alone"): 3,
        ("da", "nb", "sv"): 3,
        ("es", "pt"): 1,
        ("zh",): 0,
    }


def test_accuracy_on_held_out_texts(spark, model):
    predictions = collect_predictions(spark, texts(2, 100), model)
    assert sum(row.lang == row.label for row in predictions) >= 0.99 * len(predictions)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_long_text_is_not_truncated_and_texts_without_letters_are_undetermined(
    spark, model
):
    samples = dict(texts(3, 1))
    long_text = f"{samples['sv']} " * 500 + f"{samples['pt']} " * 20_000
    rows = [("pt", long_text), ("und", None), ("und", ""), ("und", "12 😀")]
    assert all(
        row.lang == row.label and (row.score == 0) == (row.lang == "und")
        for row in collect_predictions(spark, rows, model)
    )
    df = documents(spark, rows * 2, SCHEMA)
    filtered_df = language_id.filter_by_language_score(df, model)
    assert_same_rows(filtered_df.select("lang"), [("pt",), ("pt",)])
    assert_columns_preserved(filtered_df, df)


def test_model_is_invariant_to_row_order_and_duplicates(
    spark, training, model, as_if_large
):
    refitted = language_id.fit_language_model(
        documents(spark, set(training), SCHEMA), rows_per_language=40
    )
    assert all(
        np.array_equal(clf.weights, refitted.tournaments[name].weights)
        for name, clf in model.tournaments.items()
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], ("und", None, 0.0)), ([("fr", "oui")], ("fr", "romance", 1.0))],
)
def test_handles_empty_or_single_language_training_data(spark, rows, expected):
    fitted = language_id.fit_language_model(documents(spark, rows, SCHEMA))
    assert [
        row[1:] for row in collect_predictions(spark, [(None, "words")], fitted)
    ] == [expected]
    assert collect_predictions(spark, [], fitted) == []


def test_groups_200_unlisted_languages_into_families_and_classifies_them(spark):
    rng = random.Random(4)

    def generate_syllables(count):
        return [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3))
            for _ in range(count)
        ]

    family_syllables = [generate_syllables(5) for _ in range(40)]
    languages = {
        f"x{i:03}_Latn": family_syllables[i // 5] + generate_syllables(2)
        for i in range(200)
    }

    def generate_rows(count):
        return [
            (name, " ".join(rng.choices(vocab, k=25)))
            for name, vocab in languages.items()
            for _ in range(count)
        ]

    fitted = language_id.fit_language_model(
        documents(spark, generate_rows(5), SCHEMA), rows_per_language=4
    )
    predictions = collect_predictions(spark, generate_rows(3), fitted)
    assert sum(row.lang == row.label for row in predictions) >= 0.95 * len(predictions)
    assert len({(int(row.label[1:4]) // 5, row.family) for row in predictions}) == 40
    assert (
        sum(classifier.weights.nbytes for classifier in fitted.tournaments.values())
        <= language_id.MODEL_BYTES
    )


def test_sampling_selects_lowest_hashes_per_language(spark):
    df = documents(spark, texts(5, 90) + [("rare", "one text")] * 50, SCHEMA)
    hashes = sorted(df.select("lang", F.xxhash64("text")).distinct().collect())
    expected = [
        row
        for name in [*SYLLABLES, "rare"]
        for row in [tuple(r) for r in hashes if r.lang == name][:7]
    ]
    assert_same_rows(
        language_id._sample_training_data(df, 7)[0].select("lang", "draw"), expected
    )


def test_svm_solver_matches_gradient_descent(monkeypatch):
    monkeypatch.setattr(language_id, "TOLERANCE", 1e-4)
    rng = np.random.default_rng(1)
    labels = np.repeat([1, -1], [30, 10])
    points = rng.random((40, 8)) + 0.3 * (labels[:, None] > 0) * np.eye(8)[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    costs = language_id.SVM_PENALTY * 40 / 2 / np.where(labels > 0, 30, 10)
    weights = np.zeros(8)
    for _ in range(5_000):
        weights -= 0.005 * (
            weights
            - 2
            * (costs * labels * np.maximum(1 - labels * (points @ weights), 0))
            @ points
        )
    vectors = [(np.arange(8), point.astype(np.float32)) for point in points]
    assert language_id._fit_linear_svm(vectors, labels.tolist(), 3) == pytest.approx(
        weights, abs=0.01
    )


@pytest.mark.parametrize(
    "duels, winner",
    [
        ([-1, 1, 1], "b"),
        ([1, -0.2, 1], "a"),
        ([1, -1, 0.2], "c"),
        ([1, -1, 1], "c"),
        ([0, 0, 0], "a"),
    ],
    ids=[
        "most wins",
        "circle with a closest",
        "circle with c closest",
        "even circle",
        "all drawn",
    ],
)
def test_one_vs_one_voting_and_tie_breaking(duels, winner):
    classifier = language_id.OneVsOneClassifier(
        ("a", "b", "c"), np.array([duels], np.float32)
    )
    assert classifier.winner((np.array([0]), np.ones(1, np.float32)))[0] == winner
