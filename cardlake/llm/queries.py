"""The operators applied to a folder of tables.

Each function takes ``(spark, folder)``, where the folder holds
``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet, and
returns its full result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import alignment, forest, mixing, multiset, neighbours, personal, pieces, quality, repeats, secrets, simhash, urls

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many emails, IP addresses, cards and phones it holds, and where all personal data is."""
    found = personal.find_personal_data(_table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        kinds = F.array(*map(F.lit, personal.KINDS))
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
        )

    def number(kind: int) -> Column:
        return F.size(F.filter("seeds", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("seeds"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash of 3-word shingles and its group of near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret of every document, with its surroundings and probability."""
    return secrets.find_secrets(_table(spark, folder, "documents")).drop("text_hash")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the piece ids of its whole text, how many, and whether decoding restores the text."""
    model = pieces.PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    text = F.coalesce("text", F.lit(""))
    coded = _table(spark, folder, "documents").select("doc_id", text.alias("text"), pieces.encoded(text, model).alias("pieces"))
    return coded.select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"),
        (pieces.decoded(F.col("pieces"), model) == F.col("text")).alias("restored"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest other embeddings of every embedding whose id is divisible by 50."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: fingerprints of its text and of an edited form, and how alike they are."""
    return multiset.compare_with_edited(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the URL rule that fits and the verdict."""
    return urls.judge(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words that a mix of all sources, weighted 3, 1, 2 in turn, takes from it."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: a quality score learned from two thirds of the labels, the rest held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.scores(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what removing all passages of 400 bytes that occur elsewhere leaves of its text."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), window=400).drop("kept")


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of 4-word shingles and its group of documents that share four fifths of them."""
    found = forest.near_duplicates(_table(spark, folder, "documents"), shingle=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how the tokens of a byte-level and a SentencePiece vocabulary match."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(
        _table(spark, folder, "documents"), alignment.ByteTokens.load(os.path.join(tokenizers, BYTE_VOCABULARY)),
        alignment.MarkedPieces.load(os.path.join(tokenizers, PIECE_MODEL)),
    )
