"""Tokens, personal data, fingerprints and URL rules against plain versions of each."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from fishwork.llm.bpe import decode_ids, encode_texts, load_codec
from fishwork.llm.digest import fingerprint_edits, likeness, spliced
from fishwork.llm.pii import (
    candidates,
    find_personal_data,
    find_spans,
    fit,
    mask_personal_data,
    reliabilities,
    reliabilities_by_kind,
    strict_spans,
)
from fishwork.llm.url_filter import Rule, judge_urls


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_tokens_match_the_tokenizers_library(spark, tokenizer_file):
    rng = random.Random(1)
    texts = [None, "", "  \n", "Don't  STOP'll 12345!?", "a<|endoftext|>b", " x\x1cy É́ İ 漢字😀", "ab" * 300]
    texts += ["".join(rng.choices("aeinrsthéß'. \n12", k=rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    codec, library = load_codec(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for row in decode_ids(encode_texts(docs, codec, decoded_col="at_once"), codec).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert row.decoded == row.at_once == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(docs.limit(0), codec).count() == 0


def test_rare_words_are_encoded_once(tokenizer_file, monkeypatch):
    codec, encoded = load_codec(tokenizer_file), []
    encode_words = codec.encode_words
    monkeypatch.setattr(codec, "encode_words", lambda words: encode_words([encoded.append(w) or w for w in words]))
    texts = ["a rare zyxwvut", "again zyxwvut", "x" * 500]
    library = Tokenizer.from_file(tokenizer_file)
    for text in [*texts, *texts]:
        (ids,) = codec.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum("zyxwvut" in word for word in encoded) == 1
    assert max(map(len, codec.known)) < 500


def test_words_are_encoded_once_in_any_case_and_punctuation(tokenizer_file, monkeypatch):
    codec, encoded = load_codec(tokenizer_file), []
    encode_words = codec.encode_words
    monkeypatch.setattr(codec, "encode_words", lambda words: encode_words([encoded.append(w) or w for w in words]))
    library = Tokenizer.from_file(tokenizer_file)
    for text in ["zyxwvut", "Zyxwvut, ZYXWVUT!", "(zyxwvut) " + "zyxwvut-" * 20, "zyxwvut?"]:
        (ids,) = codec.encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoded.count("zyxwvut") == 1


def test_a_worker_goes_on_with_known_words(spark, tokenizer_file):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aeinrsth '.", k=200)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(12)
    library = Tokenizer.from_file(tokenizer_file)
    for row in encode_texts(docs, load_codec(tokenizer_file, kept_chunks=500), decoded_col="decoded", keep_known=True).collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for place, (kind, pattern) in enumerate(patterns.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match.group())
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            fits = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match.group().split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((match.start(), place, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_strict_spans_match_plain_patterns():
    rng = random.Random(2)
    for alphabet in ("aa1123..--+@@ () _0x5,é4", "0123456789012345678901234 -"):
        for _ in range(5000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert strict_spans(text) == plain_spans(text), text


def test_personal_data_is_masked_and_learned(spark):
    # Made-up numbers and keys.
    key = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    rows = [(i, f'write to ann.{i}@mail.example.com or token = "{key}" now', 0) for i in range(20)] + [(90, None, 1), (91, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    classifier = fit(docs)
    spans = find_spans(rows[0][1], classifier)
    assert [s[0] for s in spans] == ["email", "secret"]
    masked = {r.doc_id: r.text for r in mask_personal_data(docs, classifier).collect()}
    assert masked[3] == 'write to <email> or token = "<secret>" now'
    assert masked[90] is None and masked[91] == ""
    assert find_spans(f'token = "{key}"', fit(docs.limit(0))) == []


def test_reliable_labelers_are_told_from_guessing_ones():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.5
    votes = np.stack([np.where(rng.random(4000) < right, truth, ~truth) for right in (0.9, 0.85, 0.6)], axis=1) * 2 - 1
    right, p = reliabilities(votes, np.ones(len(votes)))
    assert right[0] > 0.8 and right[1] > 0.75 and right[2] < 0.7
    assert ((p > 0.5) == truth).mean() > 0.85


def test_each_kind_has_its_own_reliable_labelers():
    # The first labeler knows cards and guesses about keys; the third the other way round.
    rng = np.random.default_rng(2)
    kinds = np.repeat(["card", "secret"], 3000)
    truth = rng.random(6000) < 0.5
    right = np.where((kinds == "card")[:, None], (0.9, 0.85, 0.6), (0.6, 0.85, 0.9))
    votes = np.where(rng.random((6000, 3)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    trust, p = reliabilities_by_kind(kinds, votes, np.ones(len(votes)))
    assert trust["card"][0] > 0.8 > 0.7 > trust["card"][2]
    assert trust["secret"][2] > 0.8 > 0.7 > trust["secret"][0]
    assert ((p > 0.5) == truth).mean() > 0.85


def test_known_beginnings_of_numbers_and_keys():
    # Made-up numbers and keys; each has the vote of the lists of beginnings.
    listed = {
        "0044 20 7946 0958": 1,
        "(212) 555-0143": 1,
        "020 7946 0958": 1,
        "(112) 155-0143": -1,
        "4000 0000 0000 0001": 1,
        "9000 0000 0000 0002": -1,
        "ghp_0a1b2c3d4e5f6g7h8i9j": 1,
        "zzz_0a1b2c3d4e5f6g7h8i9j": 0,
    }
    found = {span: candidates(span, strict_spans(span)) for span in listed}
    assert {span: [c.votes[1] for c in own] for span, own in found.items()} == {span: [vote] for span, vote in listed.items()}


def test_personal_data_of_odd_rows(spark):
    rows = [(1, "mail ann@example.com or 10.0.0.1", "x"), (2, None, "y"), (3, "", None), (1, "é ann@example.com", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = find_personal_data(docs, fit(docs))
    assert found.columns == docs.columns
    spans = sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in found.collect())
    assert spans == [
        (1, [("email", 2, 17, True)]),
        (1, [("email", 5, 20, True), ("ip", 24, 32, True)]),
        (2, []),
        (3, []),
    ]
    assert find_personal_data(docs.limit(0), fit(docs.limit(0))).count() == 0


def test_fingerprints_tell_copies_from_others(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n)) for n in (300, 400, 50, 3000)]
    rows = [(5, texts[0]), (4, texts[1]), (3, texts[1]), (2, texts[2]), (1, None), (0, texts[3]), (9, "short")]
    found = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    assert found[4].fingerprint == found[3].fingerprint and found[4].near_next == 1.0 and found[4].near_edited > 0.3
    assert found[5].near_next < 0.1 and 0.3 < found[5].near_edited < 0.8
    assert found[1].n_chars == 0 and found[1].fingerprint == "" == found[1].edited_fingerprint
    assert likeness("", found[5].fingerprint) == 0.0
    assert spliced("abcde", "XYZ") == "abcXY" and spliced("abcdef", "X") == "abcX"


def test_the_longest_rule_decides(spark):
    rules = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "a.example.net", "/en/"))
    urls = {
        "http://X.Example.NET/en/1?q=/de/": ("x.example.net", "/en/1", "example.net/en/", "allow"),
        "https://a.example.net/en/": ("a.example.net", "/en/", "a.example.net/en/", "block"),
        "http://example.net/fr#x": ("example.net", "/fr", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notnet/": ("notnet", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, host string")
    found = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(urls.values())
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, ()).collect()} == {"allow"}
