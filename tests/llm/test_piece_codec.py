"""Test token encoding and decoding against the SentencePiece library."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallymill.llm import piece_codec
from tallymill.llm.piece_model import load_sentencepiece_model
from tallymill.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    load_default_sentencepiece_model,
)
from tallymill.sources.tables import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, prose


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, library, monkeypatch):
    monkeypatch.setattr(piece_codec, "CACHED_SEGMENTS", 500)
    rng = random.Random(1)
    model = load_default_sentencepiece_model()
    texts = [
        None,
        "",
        "▁",
        "a▁ b",
        "<s></s><unk><0x41>",
        "\0\r\n\t",
        "�😀𠀀é",
        "same",
        "same",
    ]
    texts += [" " * count + suffix for count in range(70) for suffix in ("", "x")]
    texts += [char * count for char in "-=*.a\r" for count in range(1, 40)]
    texts += [
        "".join(rng.choices(model.pieces[259 : rng.choice([900, 32_000])], k=12))
        for _ in range(3000)
    ]
    texts += [
        " ".join(prose(rng, 400_000)),
        "".join(rng.choices("abcdefgh", k=50_000)),
        " " * 5_000,
    ]
    ids = piece_codec.encode(F.col("text"), model)
    rows = (
        documents(spark, enumerate(texts))
        .withColumn("ids", ids)
        .select(
            "text",
            piece_codec.unpack_ids("ids"),
            piece_codec.count_ids("ids"),
            piece_codec.decode("ids", model),
        )
        .collect()
    )
    assert len(rows) == len(texts)
    for text, actual, count, decoded in rows:
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert (actual, count, decoded) == (
            expected,
            len(expected),
            library.decode(expected),
        )


def test_round_trip_matches_encode_then_decode(spark):
    model = load_default_sentencepiece_model()
    df = documents(spark, enumerate([None, "", " a▁b\n😀"]))
    round_trip_df = df.select(
        piece_codec.round_trip(F.col("text"), model).alias("trip")
    ).select("trip.*")
    ids = piece_codec.encode(F.col("text"), model)
    assert_same_rows(
        round_trip_df,
        collect_sorted_rows(df.select(ids, piece_codec.decode(ids, model))),
    )
    assert get_physical_plan(round_trip_df).count("encode_and_decode(") == 1


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(2)
    candidate_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        *(3 + byte for byte in b" a\xe2\x96\x81\xf0\x9f\x98\x80\xc3\xa9\xed\xa0\xff"),
    ]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(8)) for _ in range(3000)]
    df = create_local_df(
        spark, [(ids,) for ids in [*sequences, None]], "ids array<int>"
    )
    decoded = piece_codec.decode(
        piece_codec.pack_ids("ids"), load_default_sentencepiece_model()
    )
    for ids, text in df.select("ids", decoded).collect():
        assert text == library.decode(ids or [])


def test_bos_and_eos_tokens_can_be_omitted(spark, library):
    ids = piece_codec.unpack_ids(
        piece_codec.encode(
            F.col("text"), load_default_sentencepiece_model(), False, False
        )
    )
    actual = dict(
        documents(spark, [(1, None), (2, "Hello")]).select("doc_id", ids).collect()
    )
    assert actual == {1: [], 2: library.encode("Hello")}
    assert documents(spark, []).select(ids).collect() == []


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Append a synthetic trainer_spec message that overrides the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        model_file.read_bytes() + b"\x12\x02\x18\x01"
    )
    with pytest.raises(ValueError, match="other than BPE"):
        load_sentencepiece_model(str(tmp_path / "unigram.model"))
