"""The corpus operators applied to the tables of a folder: ``(spark, tables_dir) -> DataFrame``.

Each query runs one operator with its production settings over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fishwork.llm import language, pii, quality, toxicity
from fishwork.llm.bpe import encode_texts, load_codec
from fishwork.llm.digest import fingerprint_edits
from fishwork.llm.embedding_dedup import near_duplicate_vectors
from fishwork.llm.fill_middle import fill_in_middle, restore_texts
from fishwork.llm.learning import in_fold
from fishwork.llm.mixing import mixed_sizes
from fishwork.llm.sharding import shuffle_into_shards
from fishwork.llm.simhash import near_duplicates
from fishwork.llm.url_filter import Rule, judge_urls
from fishwork.llm.whitening import whiten


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near copies and its group."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes of every document."""
    return mixed_sizes(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of a spliced copy and of the next document."""
    return fingerprint_edits(_table(spark, tables_dir, "documents"))


# Blocked and allowed hosts and paths.
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and hash of every document's tokens, and the hash of the text they decode to.

    ``tokenizer_dir`` (or TOKENIZER_DIR) is the folder of the tokenizer file.
    """
    codec = load_codec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), kept_chunks=1_000_000)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, codec, decoded_col="decoded", keep_known=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones; the rest is held out."""
    docs, held_out = _table(spark, tables_dir, "documents"), in_fold("doc_id", 5, 0)
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from its text and its source and language section; a fifth of the labels is held out."""
    docs, held_out = _table(spark, tables_dir, "documents"), in_fold("doc_id", 5, 0)
    model = quality.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
        "site_share",
        "section_share",
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents; the rest is held out."""
    docs, held_out = _table(spark, tables_dir, "documents"), in_fold("doc_id", 4, 2)
    predicted = language.predict_language(docs.select("doc_id", "text"), language.fit(docs.where(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a hash of the strict spans, and all spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit(docs))
    strict = F.filter("spans", lambda s: s.strict)

    def written(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(strict, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(written(strict), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document after a uniform shuffle into 16 shards with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def filled_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with hashes of the result and of the text restored from it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n"))
    return restore_texts(fill_in_middle(docs)).select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_chars").cast("long").alias("prefix_chars"),
        F.col("middle_chars").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's first eight whitened components.  Deviations beyond 64 bits become null."""
    return whiten(_table(spark, tables_dir, "embeddings"), components=8).withColumn("deviation", F.col("deviation").try_cast("long"))
