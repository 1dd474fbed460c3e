"""From raw documents to training data, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: it works on the
documents that the stage before it kept and returns a DataFrame with the
same columns, except for the last, which returns token ids.  ``sf_dir`` is
the folder of input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import mixing, pieces, quality, secrets, simhash
from cardlake.llm.queries import PIECE_MODEL
from cardlake.sources.sinks import saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones takes for poor text."""
    return quality.drop_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents in the number that its weight asks for."""
    return mixing.take_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as ``doc_id, source, pieces, n_pieces``."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    coded = docs.select("doc_id", "source", pieces.encoded(F.col("text"), model).alias("pieces"))
    return coded.withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
