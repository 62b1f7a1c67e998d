"""Near-duplicate texts and embeddings against brute force."""

import random

import numpy as np
import pytest
import xxhash

from fishwork.llm.blocks import meeting_blocks
from fishwork.llm.components import connected_components
from fishwork.llm.embedding_dedup import cosine_neighbours, file_vectors, lattice_point, near_duplicate_vectors
from fishwork.llm.simhash import near_duplicates, simhash


def components(n, linked):
    """The smallest member of each one's group, by walking all pairs."""
    group = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (100, 101), (101, 100), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    words = "A b\tC d\ne F  g é".split()
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    wanted = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))
    assert simhash("A b\tC d\ne F  g é".encode()) % (1 << 64) == wanted
    assert simhash(b"Two words") % (1 << 64) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None) == simhash(b" \n") == 0


@pytest.mark.parametrize("max_bits", [0, 4, 6])
def test_near_duplicates_match_brute_force(spark, max_bits):
    # Made-up texts: unrelated ones, exact copies, and copies with a word or two changed.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "one", "one"]
    for _ in range(12):
        base = rng.choices(words, k=150)
        for changes in (0, 0, 1, 1, 2, 6):
            copy = list(base)
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), max_bits=max_bits).collect()
    prints = [simhash((t or "").encode()) for t in texts]
    wanted = components(len(texts), lambda i, j: ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= max_bits)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == dict(enumerate(zip(prints, wanted)))


def test_rows_repeated_from_a_small_table_are_not_sent_whole(spark, scratch_dir):
    spark.range(1000).write.parquet(f"{scratch_dir}/ids")
    filed = spark.read.parquet(f"{scratch_dir}/ids").selectExpr("id", "explode(sequence(1, 50)) AS slot", "id % 500 AS bits")
    met = meeting_blocks(filed, ["slot", "bits"], "id", 100)
    assert met.count() == 50_000
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()


def test_large_written_tables_are_merged_and_not_sent_whole(spark, monkeypatch):
    monkeypatch.setattr("fishwork.llm.storage._SENT_ROWS", 5, raising=False)
    texts = [f"text {i // 2} of its own with word{i // 2} and term{i // 2} in it" for i in range(40)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert all(r.component_id <= r.doc_id - r.doc_id % 2 for r in found.collect())


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    points = lattice_point(x)
    doubled = 2 * points
    assert (doubled == np.rint(doubled)).all() and (points.sum(axis=1) % 2 == 0).all()
    assert np.isin(np.abs(doubled % 2).sum(axis=1), (0, 8)).all()
    assert np.linalg.norm(x - points, axis=1).max() <= 1.0001


def test_close_vectors_are_linked(spark):
    rng = np.random.default_rng(2)
    rows, n = [], 0
    for label in (0, 1, None):
        for _ in range(30):
            base = rng.normal(size=32)
            for noise in (0, 0, 0.1, 0.2, 0.5):
                rows.append((n, [float(v) for v in np.float32(base + noise * rng.normal(size=32))], label))
                n += 1
    rows += [(n, None, 0), (n + 1, [0.0] * 32, 0), (n + 2, [float("nan")] * 32, 0), (n + 3, [None] * 32, 0), (n + 4, [1.0, 2.0], 0)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == len(rows)

    def linked(i, j):
        a, b = rows[i], rows[j]
        if i == j or a[2] is None or a[2] != b[2] or max(i, j) >= n:
            return False
        return np.dot(a[1], b[1]) / np.linalg.norm(a[1]) / np.linalg.norm(b[1]) >= 0.93

    wanted = [sum(linked(i, j) for j in range(len(rows))) for i in range(len(rows))]
    got = [found[i].n_links for i in range(len(rows))]
    assert all(g <= w for g, w in zip(got, wanted))
    assert sum(got) >= 0.9 * sum(wanted)
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


def test_a_large_group_of_close_vectors_is_counted_in_full(spark, monkeypatch):
    # Blocks far smaller than the group, so that its pairs meet across many of them.
    monkeypatch.setattr("fishwork.llm.embedding_dedup._BLOCK", 40)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    vectors = np.float32(np.concatenate((centre + 0.12 * rng.normal(size=(300, 16)), rng.normal(size=(60, 16)))))
    vectors = np.concatenate((vectors, vectors[:20]))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_duplicate_vectors(docs).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    assert [found[i].n_links for i in range(len(rows))] == (close.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == components(len(rows), lambda i, j: close[i, j])
    classes = file_vectors(docs.selectExpr("vec_id AS id", "label", "embedding AS vector", "1L AS copies"))
    parts = cosine_neighbours(classes).count()
    assert parts < close.sum() / 2
    assert near_duplicate_vectors(docs.limit(0)).count() == 0
