"""The corpus pipeline from end to end."""

import importlib.util
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fishwork.llm.mixing import MixPlan, mix


@pytest.fixture(scope="module")
def pipeline():
    spec = importlib.util.spec_from_file_location("pipeline", Path(__file__).resolve().parents[2] / "corpus_pipeline.py")
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, data_root, pipeline, scratch_dir, empty):
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        (table.limit(0) if empty else table).write.parquet(f"{scratch_dir}/{name}.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    found = pipeline.run(spark, scratch_dir).collect()
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert bool(found) != empty and {r.doc_id for r in found} <= ids
    assert all(r.token_ids and r.decoded for r in found)


def test_stages_keep_the_columns_and_the_clean_documents(spark, pipeline):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(30)), "en", "web", 0) for i in range(20)]
    rows += [(30, rows[3][1], "en", "web", 0), (4, rows[4][1], "en", "web", 0), (None, "no id here", None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = pipeline.remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(20), None])
    masked = pipeline.mask_personal_data(spark, docs, "")
    assert masked.columns == docs.columns and masked.count() == len(rows)


def test_stages_send_texts_in_small_batches(spark, pipeline):
    @F.pandas_udf("long")
    def batch_rows(ids: pd.Series) -> pd.Series:
        return pd.Series([len(ids)] * len(ids))

    docs = spark.range(3000, numPartitions=1).selectExpr("id AS doc_id", "'a text' AS text", "'en' AS lang", "'web' AS source", "6L AS n_chars")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    for chosen, largest in ((None, 1000), (1500, 1500)):
        spark.conf.unset(key)
        if chosen:
            spark.conf.set(key, chosen)
        pipeline.mask_personal_data(spark, docs, "")
        assert docs.select(batch_rows("doc_id").alias("n")).agg(F.max("n")).first()[0] == largest
    spark.conf.unset(key)


def test_pieces_of_a_slot_make_up_a_block(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(7 * i % 50)), "ab"[i % 2]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    blocks = {}
    for piece in mix(docs, MixPlan(block_words=16, shards=3)).collect():
        blocks.setdefault((piece.shard, piece.slot), []).append((piece.source, piece.text.split()))
    for shard in range(3):
        slots = sorted(slot for s, slot in blocks if s == shard)
        assert slots == list(range(len(slots)))
    sizes = Counter(sum(len(words) for _, words in pieces) for pieces in blocks.values())
    # Only the last block of a stream is shorter.
    assert max(sizes) == 16 and sizes[16] > 0.9 * len(blocks)
    assert all(len({source for source, _ in pieces}) == 1 for pieces in blocks.values())
