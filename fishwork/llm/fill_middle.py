"""Fill-in-the-middle training texts by rotating blocks in place.

A text is cut into prefix, middle and suffix, each behind a mark of its own,
and the blocks are put in the order in which a model is to learn them: what
stands around the middle first.  The text becomes one buffer; the marks are
inserted where the cuts fall, and neighbouring blocks change places by three
reversals, so no block is copied elsewhere.  Undoing the rotations and taking
out the marks gives back the exact text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Bytes scanned or reversed at a time.
_CHUNK = 1 << 16


@dataclass(frozen=True)
class FillPlan:
    """How texts are rearranged.

    ``plain_pct`` of the texts stay as they are; of the others, ``spm_pct``
    start with the suffix (form ``spm``) and the rest with the prefix
    (``psm``).  The same ``seed`` gives each id the same cuts.
    """

    plain_pct: int = 10
    spm_pct: int = 20
    seed: int = 1


def byte_offsets(buffer: bytearray, cuts: tuple[int, int]) -> list[int]:
    """Where the code points numbered ``cuts``, in rising order, start in UTF-8 ``buffer``."""
    found, before = [], 0
    for at in range(0, len(buffer), _CHUNK):
        starts = np.flatnonzero((np.frombuffer(buffer[at : at + _CHUNK], np.uint8) & 0xC0) != 0x80)
        while len(found) < len(cuts) and cuts[len(found)] < before + len(starts):
            found.append(at + int(starts[cuts[len(found)] - before]))
        before += len(starts)
    return found + [len(buffer)] * (len(cuts) - len(found))


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while end - start > 1:
        step = min(_CHUNK, (end - start) // 2)
        head = buffer[start : start + step]
        buffer[start : start + step] = buffer[end - step : end][::-1]
        buffer[end - step : end] = head[::-1]
        start, end = start + step, end - step


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the blocks ``start:cut`` and ``cut:end`` change places."""
    _reverse(buffer, start, cut)
    _reverse(buffer, cut, end)
    _reverse(buffer, start, end)


def rearrange(text: bytes, form: str, cuts: tuple[int, int]) -> bytearray:
    """``text`` with marks at ``cuts`` (code points, in rising order) and its blocks in the order of ``form``."""
    buffer = bytearray(text)
    if form == "plain":
        return buffer
    first, second = byte_offsets(buffer, cuts)
    buffer[second:second] = SUFFIX
    buffer[first:first] = MIDDLE
    buffer[:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return buffer


def restore(output: bytes, form: str) -> bytearray:
    """The text that :func:`rearrange` made ``output`` of."""
    buffer = bytearray(output)
    if form == "plain":
        return buffer
    # The block that was moved to the front starts at 0 or where the suffix does.
    start = 0 if form == "spm" else buffer.index(SUFFIX)
    rotate(buffer, start, buffer.index(PREFIX if form == "spm" else MIDDLE), len(buffer))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return buffer


def fill_in_middle(docs: DataFrame, plan: FillPlan = FillPlan(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text as ``output``.

    Columns of those names are replaced.  Cuts, form and order follow from a
    hash of the row's id, so repeated ids are cut alike where their texts are
    as long, and a null id counts as an empty one.  A null text becomes an
    empty output.  An empty text, and one that holds a mark already, stays
    plain; the two counts of characters are null for plain texts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{plan.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    n = F.char_length(text)
    cut = [F.pmod(draw, n + 1) for draw in draws[:2]]
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark.decode()))
    plain = (n == 0) | marked | (draws[2] % 100 >= 100 - plan.plain_pct)
    form = F.when(plain, "plain").when(draws[3] % 100 < plan.spm_pct, "spm").otherwise("psm")

    @F.pandas_udf("binary")
    def rearranged(texts: pd.Series, forms: pd.Series, firsts: pd.Series, seconds: pd.Series) -> pd.Series:
        return pd.Series([bytes(rearrange(t, f, (a, b))) for t, f, a, b in zip(texts, forms, firsts, seconds)], dtype=object)

    first, second = F.least(*cut), F.greatest(*cut)
    new = {
        "form": form,
        "prefix_chars": F.when(form != "plain", first),
        "middle_chars": F.when(form != "plain", second - first),
        "output": rearranged(text.cast("binary"), form, first, second).cast("string"),
    }
    kept = [F.col(c) for c in docs.columns if c not in new]
    return docs.select(*kept, *[column.alias(name) for name, column in new.items()])


def restore_texts(filled: DataFrame, restored_col: str = "restored") -> DataFrame:
    """``filled`` with the text that each ``output`` was made of, found from ``output`` and ``form`` alone."""

    @F.pandas_udf("binary")
    def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([bytes(restore(o, f)) if o is not None else None for o, f in zip(outputs, forms)], dtype=object)

    return filled.withColumn(restored_col, restored(F.col("output").cast("binary"), "form").cast("string"))
