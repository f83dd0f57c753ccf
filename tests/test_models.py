"""Validate models against NumPy, synthetic data with known structure, and held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.models import kmeans, linear, load_forecast, stories, themes
from tallymill.plans.meters import MEASURES, clean_readings, parse_power_readings
from tallymill.queries import articles, duplicates, meters, news, popularity
from tallymill.sources.tables import load_table, create_local_df
from tests.helpers import assert_same_rows


def to_pandas(df):
    return df.toArrow().to_pandas()


def rms(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture(scope="module")
def readings(spark, training_tables):
    cleaned_df = clean_readings(
        load_table(spark, training_tables, "meter_readings"), keep=()
    )
    return to_pandas(cleaned_df).dropna().to_numpy()


def min_max_scale(points):
    return (points - points.min(axis=0)) / np.ptp(points, axis=0)


def assert_cluster_quality(points, centers, sizes, max_unexplained_ratio):
    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert np.bincount(assignments).tolist() == list(sizes) and min(sizes) > 0
    for cluster, center in enumerate(centers):
        assert center == pytest.approx(
            points[assignments == cluster].mean(axis=0), abs=0.01
        )
    assert (
        squared_distances.min(axis=1).sum()
        <= max_unexplained_ratio * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_regression_matches_numpy_least_squares(spark, training_tables, readings):
    design_matrix = np.c_[np.ones(len(readings)), readings[:, :3]]
    coefficients = np.linalg.lstsq(design_matrix, readings[:, 3], rcond=None)[0]
    expected = [
        len(readings),
        *coefficients,
        rms(design_matrix @ coefficients - readings[:, 3]),
    ]
    actual = meters.meter_intensity_regression(spark, training_tables).first()
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "second", [lambda n: 0.1, lambda n: 0.3 * n + 7, lambda n: None]
)
def test_regression_returns_nulls_without_unique_solution(spark, second):
    rows = [(float(n), second(n), float(n * n)) for n in range(7)]
    fit_df = linear.fit_least_squares(
        create_local_df(spark, rows, "a double, b double, y double"), ["a", "b"], "y"
    )
    assert_same_rows(fit_df, [(0 if second(0) is None else 7, None, None, None, None)])


def test_principal_components_are_eigenvectors(spark, training_tables, readings):
    components_pdf = to_pandas(
        meters.meter_principal_components(spark, training_tables)
    )
    loadings = components_pdf.pivot(
        index="measure", columns="component_no", values="loading"
    )
    vectors = loadings.loc[list(MEASURES)].to_numpy()
    variance_ratios = (
        components_pdf.groupby("component_no").variance_share.first().to_numpy()
    )
    covariance = np.cov(min_max_scale(readings).T)
    assert vectors.T @ covariance @ vectors == pytest.approx(
        np.diag(variance_ratios) * covariance.trace()
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(4))
    assert (np.diff(variance_ratios) < 0).all() and (
        vectors.max(axis=0) > -vectors.min(axis=0)
    ).all()


def test_zero_variance_input_has_no_principal_components(spark):
    df = create_local_df(spark, [(0.1, 0.7)] * 7, "a double, b double")
    assert linear.compute_principal_components(df, ["a", "b"]).isEmpty()


def test_latent_factors_are_singular_vectors(spark, training_tables):
    incidence_pdf = to_pandas(duplicates.term_incidence(spark, training_tables))
    matrix = (
        incidence_pdf.assign(one=1.0)
        .pivot(index="doc_id", columns="feature_id", values="one")
        .fillna(0)
        .to_numpy()
    )
    factors_pdf = to_pandas(duplicates.document_latent_factors(spark, training_tables))
    vectors = factors_pdf.pivot(
        index="new_id", columns="factor_no", values="loading"
    ).to_numpy()
    singular_values = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[:-11:-1])
    assert factors_pdf.groupby(
        "factor_no"
    ).singular_value.first().to_numpy() == pytest.approx(singular_values, rel=0.001)
    assert vectors.T @ vectors == pytest.approx(np.eye(10), abs=1e-6)
    assert (
        np.linalg.norm(
            matrix @ matrix.T @ vectors - vectors * singular_values**2, axis=0
        )
        <= 0.03 * singular_values**2
    ).all()


def test_load_forecast_beats_naive_baseline_without_lookahead(spark, training_tables):
    readings_df = parse_power_readings(
        load_table(spark, training_tables, "meter_readings")
    )
    forecast = (
        to_pandas(load_forecast.forecast_load(readings_df))
        .set_index(["meter_id", "hour_start"])
        .sort_index()
    )
    test_set = forecast[forecast.held_out]
    assert rms(test_set.predicted_power - test_set.mean_power) <= 0.8 * rms(
        test_set.previous_power - test_set.mean_power
    )

    cutoff = sorted(test_set.index.get_level_values("hour_start"))[len(test_set) // 2]
    from_cutoff = F.col("read_at") >= F.lit(str(cutoff)).cast("timestamp_ntz")
    perturbed = load_forecast.forecast_load(
        readings_df.withColumn(
            "power", F.col("power") + F.when(from_cutoff, 9).otherwise(0)
        )
    )
    perturbed = to_pandas(perturbed).set_index(["meter_id", "hour_start"]).sort_index()
    up_to_cutoff = forecast.index.get_level_values("hour_start") <= cutoff
    assert perturbed.predicted_power[up_to_cutoff].to_numpy() == pytest.approx(
        forecast.predicted_power[up_to_cutoff].to_numpy()
    )


def test_meter_load_cluster_quality(spark, training_tables, readings):
    clusters_pdf = to_pandas(
        meters.meter_load_clusters(spark, training_tables)
    ).sort_values("cluster_no")
    assert_cluster_quality(
        min_max_scale(readings),
        clusters_pdf[list(MEASURES)].to_numpy(),
        clusters_pdf.point_count,
        0.6,
    )


def test_popularity_curve_cluster_quality(spark, training_tables):
    slots = (
        to_pandas(load_table(spark, training_tables, "popularity"))
        .iloc[:, 3:]
        .dropna()
        .to_numpy()
    )
    slots = slots[slots[:, -1] > 0]
    curves = slots[:, 2::3].clip(min=0) / slots.max(axis=1, keepdims=True)
    clusters_pdf = to_pandas(
        popularity.popularity_curve_clusters(spark, training_tables)
    )
    centers = clusters_pdf.pivot(
        index="cluster_no", columns="hour_no", values="center_value"
    ).to_numpy()
    assert_cluster_quality(
        curves, centers, clusters_pdf.groupby("cluster_no").series_count.first(), 0.5
    )


def test_kmeans_finds_rare_points_and_requires_k_distinct_points(spark):
    points_df = create_local_df(
        spark, [([0.0],)] * 500 + [([0.5],), ([1.0],)], "point array<double>"
    )
    assert kmeans.fit_kmeans(points_df, 3) == [([0.0], 500), ([0.5], 1), ([1.0], 1)]
    assert kmeans.fit_kmeans(points_df, 4) == []


def test_topic_accuracy_on_held_out_stories(spark, training_tables):
    predictions = to_pandas(news.news_topic_classifier(spark, training_tables)).dropna(
        subset="topic"
    )
    test_set = predictions[predictions.held_out]
    majority_topic = predictions[~predictions.held_out].topic.mode()[0]
    assert (test_set.predicted_topic == test_set.topic).mean() >= (
        test_set.topic == majority_topic
    ).mean() + 0.4


def test_topic_classifier_distinguishes_300_classes(spark, as_if_large):
    rows = [
        (5 * n + offset, f"the w{n}", f"of v{n % 7}", f"topic {n}")
        for n in range(300)
        for offset in (0, 1)
    ]
    stories_df = create_local_df(
        spark, rows, "id_link bigint, title string, headline string, topic string"
    )
    predictions = stories.predict_topics(stories_df).collect()
    assert len(predictions) == 600 and all(
        row.predicted_topic == row.topic for row in predictions
    )


def test_sentiment_error_on_held_out_stories(spark, training_tables):
    predictions = to_pandas(news.news_sentiment_model(spark, training_tables))
    assert predictions.predicted_sentiment.between(-1, 1).all()
    test_set = predictions[predictions.held_out].dropna()
    train_mean = predictions[~predictions.held_out].sentiment_title.mean()
    assert rms(test_set.predicted_sentiment - test_set.sentiment_title) <= 0.7 * rms(
        train_mean - test_set.sentiment_title
    )


def test_forecast_error_on_held_out_series(spark, training_tables):
    predictions = to_pandas(popularity.popularity_forecast(spark, training_tables))
    assert predictions.predicted_shares.between(0, 1e9).all()
    test_set = np.log1p(
        predictions[predictions.held_out].dropna().filter(like="shares")
    )
    assert rms(test_set.predicted_shares - test_set.final_shares) <= 0.8 * rms(
        test_set.early_shares - test_set.final_shares
    )


@pytest.mark.parametrize(
    "model, table, label, other",
    [
        (stories.predict_topics, "topic_news", "topic", "secret"),
        (stories.predict_sentiment, "topic_news", "sentiment_title", 1.0),
        (stories.forecast_shares, "popularity", "ts144", 1e6),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, awkward_tables, model, table, label, other
):
    original_df = load_table(spark, awkward_tables, table)
    relabeled_df = original_df.withColumn(
        label, F.when(stories.held_out(), other).otherwise(F.col(label))
    )
    before, after = (
        [(row.id_link, row[-1]) for row in model(df).collect()]
        for df in (original_df, relabeled_df)
    )
    assert all(prediction is not None for _, prediction in before)
    assert_same_rows(before, after)


@pytest.mark.parametrize(
    "model, label", [(stories.predict_topics, "t"), (stories.predict_sentiment, 0.25)]
)
def test_models_handle_one_or_zero_training_rows(spark, model, label):
    schema = "id_link bigint, title string, headline string, topic string, sentiment_title double"
    rows = [(5, "a", None, "u", -1.0), (1, None, None, "t", 0.25)]
    assert [
        row[-1] for row in model(create_local_df(spark, rows, schema)).collect()
    ] == [label, label]
    assert [
        row[-1] for row in model(create_local_df(spark, rows[:1], schema)).collect()
    ] == [None]


@pytest.fixture(scope="module")
def themed(spark):
    """Return synthetic documents whose id modulo 3 determines the first letter of their topic words."""
    rng = random.Random(8)

    def generate_words(topic_prefix):
        common_words = [f"x{int(rng.paretovariate(0.5))}" for _ in range(60)]
        return common_words + [f"{topic_prefix}{rng.randrange(30)}" for _ in range(15)]

    rows = [(doc_id, generate_words("abc"[doc_id % 3])) for doc_id in range(150)]
    return create_local_df(
        spark, [*rows, rows[0], (900, None), (901, [])], "id int, words array<string>"
    )


def test_topic_model_recovers_synthetic_topics(themed):
    rows = themes.infer_topic_mixtures(themed, "id", F.col("words"), 3).collect()
    weight_totals = Counter()
    for row in rows:
        weight_totals[row.id] += row.weight
        (prefix,) = {word[0] for word in row.leading_words.split()}
        assert (row.weight > 0.7) == (prefix == "abc"[row.id % 3])
    assert weight_totals == pytest.approx(dict.fromkeys(range(150), 1.0))


def test_topic_model_recovers_topic_with_only_rare_words(spark):
    """All 21,000 words in the first two topics have a higher document frequency than any word in the third."""
    rng = random.Random(9)
    documents = [[] for _ in range(150)]
    for topic, (prefix, vocab_size, doc_frequency) in enumerate(
        [("a", 10_500, 4), ("b", 10_500, 4), ("c", 3_000, 3)]
    ):
        for word_id in range(vocab_size):
            for document in rng.sample(documents[topic::3], doc_frequency):
                document.append(f"{prefix}{word_id}")
    documents_df = create_local_df(
        spark, list(enumerate(documents)), "id int, words array<string>"
    )
    for row in themes.infer_topic_mixtures(
        documents_df, "id", F.col("words"), 3
    ).collect():
        (prefix,) = {word[0] for word in row.leading_words.split()}
        assert (row.weight > 0.7) == (prefix == "abc"[row.id % 3])


def test_related_words_cover_vocabulary_without_favoring_frequent_words(
    spark, training_tables
):
    contents = (
        load_table(spark, training_tables, "articles")
        .select("content")
        .dropna()
        .collect()
    )
    counts = Counter(
        word
        for row in contents
        for word in re.findall(r"\w+", row.content.lower(), re.ASCII)
    )
    related_words = articles.article_related_words(spark, training_tables).collect()
    assert Counter(row.word for row in related_words) == dict.fromkeys(counts, 5)
    frequent_words = {word for word, _ in counts.most_common(30)}
    assert (
        not {row.relative for row in related_words if row.word == "space"}
        & frequent_words
    )


def test_article_topic_model_finds_six_distinct_topics(spark, data_folder):
    topics_pdf = to_pandas(articles.article_topic_model(spark, f"{data_folder}/sf0.1"))
    assert topics_pdf.groupby("article_id").weight.sum().to_numpy() == pytest.approx(1)
    assert topics_pdf.groupby("article_id").weight.max().median() > 0.6
    top_words = [
        word for words in topics_pdf.leading_words.unique() for word in words.split()
    ]
    assert len(top_words) == len(set(top_words)) == 60
