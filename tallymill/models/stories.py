"""Supervised models that predict a story's topic, title sentiment and final share count.

Every fifth id is held out: it is scored like any other row but excluded from training.
The regressions use feature hashing for words and categories, so model size is independent of the vocabulary.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymill.functions import series
from tallymill.functions.text import tokenize_lowercase
from tallymill.operators.skew import salted_join, salted_lookup_join
from tallymill.workspace import materialize

HOLDOUT_MODULUS = 5
WORD_FEATURES = 2**16
TOPIC_SMOOTHING = 0.3
EARLY_HOURS = 6


def held_out() -> Column:
    """Return a boolean column that is true for rows in the holdout set."""
    return (F.col("id_link") % HOLDOUT_MODULUS == 0).alias("held_out")


def _words(*text_cols: str) -> Column:
    return tokenize_lowercase(F.concat_ws(" ", *text_cols)).alias("words")


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.greatest(F.lit(lower), F.least(value, F.lit(upper)))


def _to_fixed_point(log_score: Column) -> Column:
    """Convert a score to a fixed-point integer so that sums do not depend on summation order."""
    return F.round(log_score * 1e9).cast("bigint")


def _fit_topic_weights(train_df: DataFrame) -> tuple[DataFrame, Row | None]:
    """Return ``(word, guess, gain, per_word)`` per topic and word, and the topic with the highest ``per_word``.

    A text's score for a topic is ``per_word`` times the text's length, plus the sum of its words' gains.
    """
    tokens_df = train_df.select(
        F.col("topic").alias("guess"), F.explode_outer("words").alias("word")
    )
    counts_df = materialize(
        tokens_df.groupBy("guess", "word").agg(F.count("word").alias("count")),
        "topic-words",
    )
    word_totals_df = materialize(
        counts_df.groupBy("word").agg(F.sum("count").alias("everywhere")), "word-totals"
    )
    smoothed_total = word_totals_df.agg(
        F.sum(F.col("everywhere") + TOPIC_SMOOTHING)
    ).first()[0]
    per_word = _to_fixed_point(F.log1p(-F.sum("count") / F.lit(smoothed_total))).alias(
        "per_word"
    )
    topics_df = materialize(
        counts_df.groupBy("guess").agg(per_word, F.count("*").alias("words")), "topics"
    )
    weights_df = salted_join(counts_df, topics_df, ["guess"], "words", "word")
    weights_df = salted_join(
        weights_df, word_totals_df, ["word"], "everywhere", "guess"
    )
    gain = _to_fixed_point(
        -F.log1p(-F.col("count") / (F.col("everywhere") + TOPIC_SMOOTHING))
    )
    fallback = topics_df.orderBy(F.desc("per_word"), "guess").first()
    return weights_df.select("word", "guess", gain.alias("gain"), "per_word"), fallback


def predict_topics(stories: DataFrame) -> DataFrame:
    """Predict each story's topic from its title and headline using naive Bayes.

    Complement naive Bayes (Rennie et al., 2003) reduces the bias toward the majority class. The model
    is a table of word weights per topic that is joined to the stories, so it scales to any number of topics.
    """
    df = stories.select("id_link", "topic", held_out(), _words("title", "headline"))
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()), "stories")
    weights_df, fallback = _fit_topic_weights(
        df.filter(~F.col("held_out") & F.col("topic").isNotNull())
    )
    output_cols = ["id_link", "topic", "held_out"]
    if fallback is None:
        return df.select(
            *output_cols, F.lit(None).cast("string").alias("predicted_topic")
        )

    length = F.array_size("words").alias("length")
    matched_df = salted_lookup_join(
        df.select("row", length, F.explode("words").alias("word")),
        weights_df,
        ["word"],
        "row",
    )
    # Scores are relative to the fallback topic, which is the prediction for a text with no known words.
    score = F.sum("gain") + F.first(
        F.col("length") * (F.col("per_word") - fallback.per_word)
    )
    scores_df = (
        matched_df.groupBy("row", "guess")
        .agg(score.alias("score"))
        .filter(F.col("score") > 0)
    )
    best_topic_df = scores_df.groupBy("row").agg(
        F.max(F.struct("score", "guess")).guess.alias("guess")
    )
    prediction = F.coalesce("guess", F.lit(fallback.guess)).alias("predicted_topic")
    return df.join(best_topic_df, "row", "left").select(*output_cols, prediction)


def predict_sentiment(stories: DataFrame, penalty: float = 0.3) -> DataFrame:
    """Predict each title's sentiment from its words, using ridge regression trained on the feed's scores."""
    df = stories.select("id_link", "sentiment_title", held_out(), _words("title"))
    df = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES
    ).transform(df)
    df = Normalizer(inputCol="counts", outputCol="features").transform(df)
    train_df = df.filter(~F.col("held_out") & F.col("sentiment_title").isNotNull())
    train_count, label_stddev = train_df.agg(
        F.count("*"), F.stddev_pop("sentiment_title")
    ).first()
    prediction = F.lit(None).cast("double")
    if train_count:
        # MLlib scales the penalty by the row count and the label's standard deviation. Undo both so
        # that rare words get the same regularization regardless of corpus size.
        estimator = LinearRegression(
            labelCol="sentiment_title",
            regParam=penalty * label_stddev / train_count,
            standardization=False,
            maxIter=20,
            tol=1e-3,
        )
        df = estimator.fit(train_df).transform(df)
        prediction = _clip(F.col("prediction"), -1.0, 1.0)
    return df.select(
        "id_link",
        "sentiment_title",
        "held_out",
        prediction.alias("predicted_sentiment"),
    )


def forecast_shares(popularity: DataFrame) -> DataFrame:
    """Predict final shares from the first six hours, for every series observed by its sixth hour.

    The model is linear in ln(1 + shares) after each hour, with an offset per platform and topic. Null
    slots are backfilled from the next slot. If there is no training data, no growth is predicted.
    """
    slot_cols = series.get_slot_columns(popularity.columns)
    early_cols = slot_cols[: EARLY_HOURS * series.SLOTS_PER_HOUR]
    hourly_features = {
        f"after_{end}": F.log1p(
            F.greatest(F.coalesce(*early_cols[end - 1 :]), F.lit(0.0))
        )
        for end in range(
            series.SLOTS_PER_HOUR, len(early_cols) + 1, series.SLOTS_PER_HOUR
        )
    }
    df = popularity.filter(F.col(early_cols[-1]) >= 0).select(
        "id_link",
        "platform",
        "topic",
        F.col(early_cols[-1]).alias("early_shares"),
        F.when(F.col(slot_cols[-1]) >= 0, F.col(slot_cols[-1])).alias("final_shares"),
        held_out(),
        (F.col(early_cols[-1]) == 0).alias("unshared"),
        *(feature.alias(name) for name, feature in hourly_features.items()),
    )
    df = materialize(df, "early-hours")
    train_df = (
        df.filter(~F.col("held_out"))
        .withColumn("label", F.log1p("final_shares"))
        .dropna()
    )
    prediction = F.col("early_shares")
    if not train_df.isEmpty():
        stages = [
            FeatureHasher(
                inputCols=["platform", "topic"], outputCol="shard", numFeatures=128
            ),
            VectorAssembler(
                inputCols=[*hourly_features, "unshared", "shard"], outputCol="features"
            ),
            LinearRegression(solver="normal", regParam=1e-3),
        ]
        df = Pipeline(stages=stages).fit(train_df).transform(df)
        prediction = F.expm1(_clip(F.col("prediction"), 0.0, 700.0))
    output_cols = ["id_link", "platform", "early_shares", "final_shares", "held_out"]
    return df.select(*output_cols, prediction.alias("predicted_shares"))
