"""Loaders for the training corpus tables and their tokenizers."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.piece_model import SentencePieceModel, load_sentencepiece_model
from tallymill.llm.tokenizer_pair import TokenizerPair

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``embeddings`` or ``benchmark`` from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_sentencepiece_model(
    tokenizer_dir: str | None = None,
) -> SentencePieceModel:
    """Load the 32k SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_sentencepiece_model(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE
        )
    )


def load_default_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the 50k byte-level tokenizer and the 32k SentencePiece model from the same directory."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TokenizerPair.load(
        os.path.join(tokenizer_dir, BYTE_LEVEL_TOKENIZER_FILE),
        os.path.join(tokenizer_dir, SENTENCEPIECE_MODEL_FILE),
    )
