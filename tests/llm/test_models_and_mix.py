"""Text models on held-out rows, and the mix of sources."""

import random

import numpy as np
import pytest

from fishwork.llm import language, quality, toxicity
from fishwork.llm.learning import in_fold, word_hashes
from fishwork.llm.mixing import MixPlan, mix, mixed_sizes, permuted, shard_counts, target_sizes


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return tuple(spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))


def test_words_hash_alike_whatever_their_case_and_place():
    one, other = word_hashes("Ärger, tea"), word_hashes("x TEA ärger")
    assert (one[0] == other[2]).all() and (one[1] == other[1]).all() and word_hashes("").shape == (0, 2)
    assert word_hashes("teacup")[0, 1] == word_hashes("teacher")[0, 1] != word_hashes("tear")[0, 0]


def test_toxicity_on_held_out_texts(spark, data_root):
    # The larger tables, as few texts are toxic.
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(~in_fold("doc_id", 5, 0)))
    held_out = docs.join(labels.where(in_fold("doc_id", 5, 0)), "doc_id")
    rows = toxicity.score_toxicity(held_out, model).select("toxic", "toxicity").collect()
    found, toxic = np.array([r.toxicity >= 0.5 for r in rows]), np.array([r.toxic == 1 for r in rows])
    assert (found & toxic).sum() > 0.85 * toxic.sum()
    assert (found & toxic).sum() > 0.85 * found.sum()


def test_toxicity_of_odd_rows(spark):
    assert toxicity.train([], [], []).score("anything") < 0.5
    # Texts made up for the test: a phrase is bad, its words alone are not.
    words = "tea cup red pot sun hat box".split()
    rng = random.Random(4)
    texts = [[rng.choice(words) for _ in range(12)] + ["bad"] * (i % 3 > 0) + ["deed"] * (i % 3 < 2) for i in range(300)]
    model = toxicity.train([" ".join(t) for t in texts], [int(i % 3 == 1) for i in range(300)], ["en"] * 300)
    assert model.score("tea cup bad deed hat") >= 0.5 > max(model.score("tea deed hat"), model.score("tea cup hat bad"))
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "!? 12", None)], "doc_id long, text string, toxicity string")
    scored = toxicity.score_toxicity(rows, model)
    assert scored.columns == rows.columns and {r.toxicity for r in scored.where("doc_id < 3").collect()} == {model.score("")}
    assert toxicity.score_toxicity(rows.limit(0), model).count() == 0


def test_language_on_held_out_texts(corpus):
    docs, _ = corpus
    model = language.fit(docs.where(~in_fold("doc_id", 4, 2)))
    rows = language.predict_language(docs.where(in_fold("doc_id", 4, 2)), model).collect()
    assert np.mean([r.language.name == r.lang for r in rows]) > 0.95
    assert model.predict([None, "", "12 !"]) == (["und"] * 3, [0.0] * 3)
    assert language.train([], []).predict(["text"]) == (["und"], [0.0])


def test_quality_on_held_out_texts(corpus):
    docs, labels = corpus
    model = quality.fit(docs, labels.where(~in_fold("doc_id", 5, 0)))
    rows = quality.score_quality(docs, model).join(labels.where(in_fold("doc_id", 5, 0)), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.9
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_targets_share_by_weight_up_to_the_cap():
    assert target_sizes([100, 100, 100], (1, 1, 1)) == [100, 100, 100]
    assert target_sizes([10, 100, 100], (5, 2, 1)) == [30, 120, 60]
    assert target_sizes([], ()) == []


def test_shards_add_up_and_permutations_are_whole():
    counts = shard_counts([1000, 10, 0], 7, seed=1)
    assert counts.sum(axis=0).tolist() == [1000, 10, 0] and np.ptp(counts.sum(axis=1)) <= 1
    for n in (1, 2, 7, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, 5)).tolist()) == list(range(n))


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " \n".join(["word"] * rng.randint(0, 900)), rng.choice("aaaabc"), i) for i in range(200)]
    rows += [(500, None, "a", 1), (501, "  ", None, 1), (502, "in no source", None, 1), (7, *rows[7][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    plan = MixPlan(block_words=32, shards=5)
    sizes = mixed_sizes(docs, plan).collect()
    assert len(sizes) == len(rows) and all(r.taken <= 3 * r.size for r in sizes)
    for target in {r.target for r in sizes}:
        taken = sum(r.taken for r in sizes if r.target == target)
        assert abs(taken - target) <= 0.05 * target + 32
    assert sorted(sizes) == sorted(mixed_sizes(docs, plan).collect())
    pieces = mix(docs, plan).collect()
    assert sum(len(r.text.split()) for r in pieces) == sum(r.taken for r in sizes)
    assert mix(docs.limit(0), plan).count() == 0 == mixed_sizes(docs.limit(0), plan).count()
