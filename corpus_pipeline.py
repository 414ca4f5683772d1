"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import mixing, near_duplicates, packing, secrets, toxicity
from cellscope.llm.queries import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the table labels, does not find toxic. Rows without doc_id stay if their text is clean."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_clean(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts share 80% of their five-word shingles.

    Different texts under one doc_id, or without any, are documents of their own. Rows that repeat both count once.
    """
    key = max(docs.columns, key=len) + "_key"  # longer than every column, so none has this name
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.unhex(F.md5("text")).alias("text"))  # rows with an id come first
    docs = docs.withColumn(key, row)
    found = near_duplicates.near_duplicates(docs.select(F.col(key).alias("doc_id"), "text"), threshold=0.8)
    kept = docs.join(found.where("NOT kept").select(F.col("doc_id").alias(key)).distinct(), key, "left_anti")
    repeated = docs.groupBy(key).count().where("count > 1").select(key)
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key).dropDuplicates([key]))
    return kept.drop(key)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in random order."""
    return mixing.mix_sources(docs, exponent=0.7).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens, with their token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
