"""Tests for memory release and batch sizes in the corpus operators' Python workers."""

from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tallymill.llm import piece_codec, workers


def test_both_memory_pools_release_unused_memory_before_and_after_a_task(monkeypatch):
    events = []
    for name in ("default", "system"):
        pool = SimpleNamespace(release_unused=lambda name=name: events.append(name))
        monkeypatch.setattr(pa, f"{name}_memory_pool", lambda pool=pool: pool)
    for batch in workers.releases_memory(iter)(["batch"]):
        events.append(batch)
    assert events == ["default", "system", "batch", "default", "system"]


def test_encoding_stage_limits_arrow_batch_size(spark, monkeypatch):
    @F.arrow_udf("ids binary, decoded string")
    def measure_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.repeat(b"%d" % texts.nbytes, len(texts)), texts], ["ids", "decoded"]
        )

    monkeypatch.setattr(
        piece_codec, "round_trip", lambda text, _: measure_batch_bytes(text)
    )
    columns = [
        "id AS doc_id",
        "rpad(string(id), 10000, ' word') AS text",
        "'en' AS lang",
        "'web' AS source",
    ]
    encoded_rows = corpus_pipeline.encode_pieces(
        spark, spark.range(0, 1_000, 1, 1).selectExpr(*columns), ""
    ).collect()
    assert (
        len(encoded_rows) == 1_000
        and max(int(row.token_ids) for row in encoded_rows) < 3 << 20
    )
