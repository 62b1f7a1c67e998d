"""Document fingerprints made of a text's most improbable byte windows.

Every window of 32 bytes has an entropy.  How common each entropy is over the
whole corpus gives a ranking, rarest first, and a window counts as a feature
if it is the rarest around for long enough as one moves through the text.
Features so depend only on nearby bytes: an edit changes only those close to
it.  They go into a chain of Bloom filters, and two texts are as alike as
their filters share more set bits than chance would have it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of a window; also how many windows in a row are compared, and for how
# many of these rows a window must be the rarest to become a feature.
WINDOW, NEIGHBOURS, POPULAR = 32, 32, 8
# Entropies are told apart in steps of 1/40 bit.
LEVELS = 5 * 40 + 1
# Bits of a filter, features it takes, and bits that each of them sets.
FILTER_BITS, CAPACITY, HASHES = 2048, 160, 5
# Bytes that are looked at together, and what must be seen around a window to judge it.
_GROUP, _MARGIN = 1 << 20, WINDOW + 2 * NEIGHBOURS
# n * log2(n) in whole millionths, so that equal windows get equal sums.
_N_LOG_N = np.round([n * np.log2(max(n, 1)) * 1e6 for n in range(WINDOW + 1)]).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that starts at each byte but the last ``WINDOW - 1``."""
    # How often a byte occurs in the window that ends, and the one that begins, with it.
    ending, beginning = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        ending[gap:] += same
        beginning[:-gap] += same
    step = np.diff(_N_LOG_N, prepend=0)
    # Moving on by one byte takes out the first and adds the next.
    first = _N_LOG_N[np.bincount(data[:WINDOW])].sum()
    moved = step[ending[WINDOW:]] - step[beginning[: len(data) - WINDOW]]
    spread = np.concatenate(([first], first + np.cumsum(moved)))
    return np.round((np.log2(WINDOW) - spread / (WINDOW * 1e6)) * 40).astype(np.int64)


def _laid_out(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts side by side, in groups of bounded size: the bytes, whose window starts at each, and whether to judge it here.

    The owner is -1 where no window of a text starts.  A text shorter than a
    window is filled up with zeros.  A long text is cut into parts that
    overlap, so that each window is judged once with all that matters around it.
    """
    parts: list[tuple[int, bytes, int, int]] = []
    size = 0
    for i, text in enumerate(texts):
        text = text.ljust(WINDOW, b"\0") if text else b""
        for at in range(0, len(text), _GROUP):
            low = max(0, at - _MARGIN)
            part = text[low : at + _GROUP + _MARGIN]
            parts.append((i, part, at - low, at - low + _GROUP))
            size += len(part) + _MARGIN
            if size >= _GROUP:
                yield _joined(parts, size)
                parts, size = [], 0
    if parts:
        yield _joined(parts, size)


def _joined(parts: list[tuple[int, bytes, int, int]], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Every part has room before and after it, so that its place in the group doesn't matter.
    size += _MARGIN
    data, owner, judged = np.zeros(size, np.uint8), np.full(size, -1), np.zeros(size, bool)
    at = _MARGIN
    for i, part, low, high in parts:
        data[at : at + len(part)] = np.frombuffer(part, np.uint8)
        owner[at : at + len(part) - WINDOW + 1] = i
        judged[at + low : at + min(high, len(part))] = True
        at += len(part) + _MARGIN
    return data, owner, judged & (owner >= 0)


def features(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The 64-bit hashes of each text's features, in text order; ``ranks`` has the rarity of each entropy level."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for data, owner, judged in _laid_out(texts):
        n = len(data) - WINDOW + 1
        place = np.arange(n)
        rarity = np.where(owner[:n] >= 0, ranks[entropy_levels(data)], LEVELS) * n + place
        # The rarest of each row of neighbours, the first of equals: rows of 1, 2, 4 ... windows.
        width = 1
        while width < NEIGHBOURS:
            rarity = np.minimum(rarity[:-width], rarity[width:])
            width *= 2
        won = np.bincount(rarity % n, minlength=n)
        at = np.flatnonzero((won >= POPULAR) & judged[:n])
        words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at].copy().view("<u8")
        mixed = np.full(len(at), 0x9E3779B97F4A7C15, np.uint64)
        for column in words.T:
            mixed = (mixed ^ column) * np.uint64(0xFF51AFD7ED558CCD)
            mixed ^= mixed >> np.uint64(32)
        owners = owner[at]
        cuts = np.flatnonzero(np.diff(owners)) + 1
        for own, i in zip(np.split(mixed, cuts), owners[np.concatenate(([0], cuts))] if len(at) else []):
            found[i].append(own)
    return [pd.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64) for own in found]


def digest(hashes: np.ndarray) -> str:
    """Features as a chain of Bloom filters, each written in base 64; empty without features."""
    if not len(hashes):
        return ""
    bits = np.zeros((-(-len(hashes) // CAPACITY), FILTER_BITS), bool)
    nth = np.arange(len(hashes)) // CAPACITY
    for i in range(HASHES):
        bits[nth, (hashes >> np.uint64(12 * i)).astype(np.int64) % FILTER_BITS] = True
    return ".".join(base64.b64encode(row.tobytes()).decode() for row in np.packbits(bits, axis=1))


def _filters(fingerprint: str) -> np.ndarray:
    return np.stack([np.frombuffer(base64.b64decode(part), "<u8") for part in fingerprint.split(".")])


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1: 1 if equal, 0 if they share no more bits than by chance.

    Each filter of the shorter chain counts with its best match in the other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    one, other = sorted((_filters(a), _filters(b)), key=len)
    shared = np.bitwise_count(one[:, None] & other[None]).sum(axis=2, dtype=float)
    set_one, set_other = (np.bitwise_count(x).sum(axis=1, dtype=float) for x in (one, other))
    chance = np.outer(set_one, set_other) / FILTER_BITS
    most = np.minimum(set_one[:, None], set_other[None])
    over = np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1)
    best = over.max(axis=1)
    if len(one) == len(other):
        best = (best + over.max(axis=0)) / 2
    return float(best.mean())


def rarity_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The rank of each entropy level, from the rarest over all windows of ``docs`` to the commonest."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS, np.int64)
        for rows in batches:
            for data, _, judged in _laid_out([t or b"" for t in rows["text"]]):
                total += np.bincount(entropy_levels(data)[judged[: len(data) - WINDOW + 1]], minlength=LEVELS)
        yield pd.DataFrame({"level": np.arange(LEVELS), "n": total})

    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    counted = texts.mapInPandas(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n"))
    # One row for each of the fixed number of levels.
    totals = np.zeros(LEVELS, np.int64)
    for row in counted.collect():
        totals[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(LEVELS)
    return ranks


def fingerprints(texts: list[str], ranks: np.ndarray) -> list[str]:
    """The fingerprint of each text."""
    return [digest(own) for own in features([t.encode("utf-8", "replace") for t in texts], ranks)]


def spliced(text: str, following: str) -> str:
    """``text`` with its second half replaced by as much of the start of ``following`` as there is."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints every text of ``docs`` and a spliced copy of it, and says how alike they are.

    The next document is the one with the next smaller id, and after the
    smallest the largest; the copy has the next document's start as its second
    half.  Returns ``(<id_col>, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``.  A null text counts as
    empty.  Rows with equal ids follow each other in the order of their texts;
    a single row is its own next one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranks = rarity_ranks(rows)
    # Ranges of ids, one for each task; the largest id of a range is what follows the range above.
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(rows.approxQuantile("id", [i / n_ranges for i in range(1, n_ranges)], 0.2 / n_ranges) or [0.0])

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="right"), dtype="int32")

    heads = sorted((r["range"], r["id"]) for r in rows.groupBy(range_of("id").alias("range")).agg(F.max("id").alias("id")).collect())
    above = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def ranges_of(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids.to_numpy(), side="right").tolist()
        return pd.Series([[r, above[i]] if i in above else [r] for r, i in zip(own, ids)], dtype=object)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            held = batch[-1:]
            own = np.flatnonzero(batch["visits"].to_numpy()[:-1] == 0)
            texts = batch["text"].tolist()
            edited = [spliced(texts[i], texts[i + 1]) for i in own]
            prints, edited_prints = fingerprints(texts, ranks), fingerprints(edited, ranks)
            yield pd.DataFrame(
                {
                    id_col: batch["id"].to_numpy()[own],
                    "n_chars": [len(texts[i]) for i in own],
                    "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                    "fingerprint": [prints[i] for i in own],
                    "edited_fingerprint": edited_prints,
                    "near_edited": [likeness(prints[i], e) for i, e in zip(own, edited_prints)],
                    "near_next": [likeness(prints[i], prints[i + 1]) for i in own],
                }
            )

    placed = rows.select("id", "text", F.posexplode(ranges_of("id")).alias("visits", "range"))
    ordered = placed.repartition(n_ranges, "range").sortWithinPartitions("range", "visits", F.desc("id"), "text")
    return ordered.mapInPandas(
        compare,
        f"{id_col} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
