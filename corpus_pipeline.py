"""Prepare a text corpus for training: filter, deduplicate, mask, mix and tokenize.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, tables_dir)``
and works on all rows that the one before it kept; ``run`` applies them to the
``documents`` table and writes what each returns, so a lost executor costs only
the stage under way.  All stages but the last return the columns of
``documents``; an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishwork.llm import pii, toxicity
from fishwork.llm.bpe import encode_texts, load_codec
from fishwork.llm.mixing import mix
from fishwork.llm.simhash import near_duplicates
from fishwork.llm.storage import stored
from fishwork.llm.workers import send_small_batches


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a network trained on the ``labels`` table doesn't find toxic."""
    send_small_batches(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    return toxicity.score_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Of rows with the same id and text one stays; other rows that share an id
    stay or go together.  Documents without an id stay, as nothing tells them apart.
    """
    send_small_batches(spark)
    found = near_duplicates(docs, shingle=4, max_bits=4)
    copies = found.where("doc_id <> component_id").select("doc_id")
    rows = docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return rows.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    send_small_batches(spark)
    return pii.mask_personal_data(docs, pii.fit(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of all sources: a row for each piece of a document that a slot takes."""
    send_small_batches(spark)
    return mix(docs).select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece's id, source, token ids and the text they decode to.  TOKENIZER_DIR holds the tokenizer file."""
    send_small_batches(spark)
    codec = load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encode_texts(docs.select("doc_id", "source", "text"), codec, decoded_col="decoded").drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash near-dedup", remove_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("bpe encoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenized mix of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
