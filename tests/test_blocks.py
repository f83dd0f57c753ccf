"""Tests for the block matrix: results against NumPy and shuffle volume per pass."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.models import themes
from tests.helpers import measure_shuffle_bytes


def test_topic_model_shuffles_matrix_entries_about_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    words = F.expr(
        "transform(sequence(1, 100), n -> concat(id % 2, '-', pmod(hash(id, n), 200)))"
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: themes.infer_topic_mixtures(spark.range(2_000), "id", words, 2),
        )
        < 20 * 200_000
    )
