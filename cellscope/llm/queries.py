"""Jobs over the tables documents, labels and embeddings of a folder, each with production settings.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import embedding_duplicates, mixing, multi_index, packing, quality, secrets, token_files, top_k, toxicity, whitening
from cellscope.llm.near_duplicates import near_duplicates

#: Kinds of secrets that are counted and hashed; the others are in the list of all spans.
BASE_KINDS = ["assign", "access", "hex"]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed share of the documents, by the CRC-32 of the doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def best_matching_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = _read(spark, folder, "embeddings")
    return top_k.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates(_read(spark, folder, "documents"), threshold=0.85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(_read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048, end=1)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return embedding_duplicates.near_duplicate_vectors(_read(spark, folder, "embeddings"), threshold=0.95)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    model = quality.fit_quality(_read(spark, folder, "documents"), _read(spark, folder, "labels").where(_fold(3) != 1))
    scores = quality.score_quality(_read(spark, folder, "documents"), model)
    return _judged(scores, _fold(3) == 1, "quality_score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    model = toxicity.fit_toxicity(_read(spark, folder, "documents"), _read(spark, folder, "labels").where(_fold(5) != 0))
    return _judged(toxicity.score_toxicity(_read(spark, folder, "documents"), model), _fold(5) == 0, "toxicity")


def _judged(scores: DataFrame, held_out: Column, score: str) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"))


def token_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to compressed token files and read back: place, length and checksum of each."""
    path = f"{spark.conf.get('spark.checkpoint.dir')}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(_read(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of the documents with small sources repeated more often than large ones."""
    return mixing.mix_sources(_read(spark, folder, "documents"), exponent=0.7)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    found = secrets.scan_secrets(_read(spark, folder, "documents").select("doc_id", "text"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 main directions of all embeddings, scaled to unit variance.

    n and deviation tell how many distinct vectors the fit has and how far each vector lies from their mean.
    explained is the direction's share of the variance, identity_error how far the covariance is from the identity.
    """
    rows = whitening.whole_numbers(_read(spark, folder, "embeddings"))
    model = whitening.fit_whitening(rows, components=16)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    found = whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained, "place").alias("explained"), F.lit(model.error).alias("identity_error"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours found for every twentieth embedding among all others."""
    vectors = _read(spark, folder, "embeddings")
    return multi_index.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
