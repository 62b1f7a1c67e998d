"""Rearranging texts for fill-in-the-middle learning, against plain slicing, and back."""

import random

import pytest

from fishwork.llm.fill_middle import FillPlan, fill_in_middle, rearrange, restore, restore_texts


def expected(text, form, a, b):
    if form == "plain":
        return text
    head, middle, tail = text[:a], text[a:b], text[b:]
    return f"<S>{tail}<P>{head}<M>{middle}" if form == "spm" else f"<P>{head}<S>{tail}<M>{middle}"


@pytest.mark.parametrize("form", ["plain", "spm", "psm"])
def test_rotations_equal_slicing_and_are_undone(form):
    rng = random.Random(1)
    texts = ["a", "<P", "é<", ">S>日本", "<<S", "😀" * 9] + ["".join(rng.choices("ab<SPM>é日😀", k=rng.randrange(1, 40))) for _ in range(300)]
    texts = [t for t in texts if not any(mark in t for mark in ("<P>", "<S>", "<M>"))]
    for text in [*texts, "xé" * 200_000]:
        a, b = sorted(rng.randrange(len(text) + 1) for _ in range(2))
        output = rearrange(text.encode(), form, (a, b))
        assert output.decode() == expected(text, form, a, b)
        assert restore(bytes(output), form).decode() == text


def test_odd_rows_and_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "has <M> in it", None), (None, "no id", "x"), (5, "twice", "x"), (5, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = restore_texts(fill_in_middle(docs, FillPlan(plain_pct=0))).collect()
    assert [(r.doc_id, r.text) for r in found] == [row[:2] for row in rows]
    assert [r.form == "plain" for r in found] == [True, True, True, False, False, False]
    assert [r.restored for r in found] == [text or "" for _, text, _ in rows]
    assert found[4] == found[5] and found[0].prefix_chars is None
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_shares_of_the_forms(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'some text' as text")
    forms = {r.form: r["count"] for r in fill_in_middle(docs, FillPlan(plain_pct=25, spm_pct=50)).groupBy("form").count().collect()}
    assert forms["plain"] == pytest.approx(1000, abs=150)
    assert forms["spm"] == pytest.approx(1500, abs=150)
