"""The corpus queries over whole tables, against plain computations."""

import hashlib
import re
import zlib

import pytest

from fishwork.llm import queries


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprints_of_spliced_texts(spark, tables, texts):
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    found = queries.document_fingerprints(spark, tables).collect()
    assert len(found) == len(texts)
    prints = {r.doc_id: r.fingerprint for r in found}
    for r in found:
        text, half = texts[r.doc_id], len(texts[r.doc_id]) // 2
        edited = text[: len(text) - half] + texts[following[r.doc_id]][:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha256(edited))
        assert (r.edited_fingerprint == r.fingerprint) or edited != text
        if prints[following[r.doc_id]] == r.fingerprint:
            assert r.near_next == 1


def test_verdicts_follow_the_longest_rule(spark, tables):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url").collect()}
    for r in queries.url_verdicts(spark, tables).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = ("".join(c.lower() if c.isascii() else c for c in parts[1]), parts[2]) if parts else ("", "")
        fitting = [k for k in rules if (host == k[0] or host.endswith("." + k[0])) and path.startswith(k[1])]
        rule = max(fitting, key=lambda k: len(k[0]) + len(k[1]), default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule and "".join(rule))
        assert r.verdict == (rules[rule] if rule else "allow")


def test_the_mix_takes_each_sources_share(spark, tables, texts):
    found = queries.source_mix(spark, tables).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for i, text in texts.items()}
    assert {r.doc_id: r.size for r in found} == sizes
    sources = {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        own = sources.setdefault((r.source_size, r.target), [0, 0])
        own[0], own[1] = own[0] + r.size, own[1] + r.taken
    assert sum(target for _, target in sources) == pytest.approx(sum(sizes.values()))
    for (size, target), (counted, taken) in sources.items():
        assert counted == size and taken == pytest.approx(target, rel=0.05, abs=256)


def test_shards_and_filled_middles(spark, tables, texts):
    places = queries.shard_places(spark, tables).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in places} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    counts = [sum(r.shard == shard for r in places) for shard in range(16)]
    assert max(counts) - min(counts) <= 1
    filled = queries.filled_middles(spark, tables).collect()
    assert {r.doc_id: r.restored_sha256 for r in filled} == {i: sha256(t) for i, t in texts.items()}


def test_whitened_embeddings(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").where("embedding IS NOT NULL").count()
    found = queries.whitened_embeddings(spark, tables).toPandas()
    assert len(found) == 8 * rows and found["identity_error"].max() < 1e-4
    # Of unit variance, around 0.
    assert found.groupby("component")["whitened"].apply(lambda w: (w**2).mean()).tolist() == pytest.approx([1] * 8)
