"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A text's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so texts that share most shingles differ in few
bits.  Two texts are linked when their fingerprints differ in at most
``max_bits`` bits.

Candidates come from the pigeonring principle.  Cut the 64 bits into
``max_bits + 1`` segments on a ring.  If two fingerprints differ in at most
``max_bits`` bits, some segment starts a chain whose first ``l`` segments
together differ in at most ``l * max_bits / (max_bits + 1)`` bits, for every
``l``: nothing in the first segment, and at most one bit in the first two.
So each fingerprint is filed under every chain of two segments with one bit of
the second left out, and only fingerprints filed together are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.llm.blocks import grouped, meeting_blocks, whole_groups
from fishwork.llm.components import connected_components
from fishwork.llm.storage import stored, to_join
from fishwork.llm.workers import release_memory

# Shingles hashed at a time, so that memory doesn't grow with the text.
_CHUNK = 1 << 16
# Rows of a block of fingerprints that are filed together; larger groups are split.
_BLOCK = 4096
# Fingerprints that one task files.
_TASK_PRINTS = 1 << 14
# Up to this many fingerprints in a group, all pairs are compared in one go.
_SMALL = 12


def simhash(text: bytes | None, shingle: int = 4) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        spans = zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(ends))
    return int(bits.view(">i8")[0])


def chain_masks(max_bits: int) -> list[int]:
    """The bits that each filing of a fingerprint keeps, as signed 64-bit numbers."""
    if max_bits == 0:
        return [-1]
    edges = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    segments = [range(a, b) for a, b in pairwise(edges)]
    masks = []
    for i, segment in enumerate(segments):
        following = segments[(i + 1) % len(segments)]
        chain = sum(1 << bit for bit in (*segment, *following))
        masks += [chain & ~(1 << left_out) for left_out in following]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(values: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect what is connected among distinct ``values``: one for each value found from another."""
    a, b, rest = [], [], values
    while len(rest):
        root, rest = rest[0], rest[1:]
        open_ends = [root]
        while open_ends and len(rest):
            near = np.bitwise_count(rest ^ open_ends.pop()) <= max_bits
            found, rest = rest[near], rest[~near]
            a.append(np.full(len(found), root))
            b.append(found)
            open_ends.extend(found)
    return a, b


def _group_links(group: np.ndarray, values: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links within each run of equal ``group`` numbers."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(starts, append=len(group))
    small = np.repeat(sizes <= _SMALL, sizes)
    a, b = [values[:0]], [values[:0]]
    for step in range(1, _SMALL):
        i = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
        i = i[np.bitwise_count(values[i] ^ values[i + step]) <= max_bits]
        a.append(values[i])
        b.append(values[i + step])
    for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
        more = _spanning_links(np.unique(values[start : start + size]), max_bits)
        a += more[0]
        b += more[1]
    links = pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})
    return links[links["a"] != links["b"]].drop_duplicates()


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    The links are enough to connect every such pair, directly or through
    others, without listing all pairs of a large group.
    """
    # Each fingerprint is filed many times, so its table is spread over more tasks than its size calls for.
    tasks = -(-fingerprints.count() // _TASK_PRINTS) or 1
    filed = fingerprints.repartition(tasks).select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in chain_masks(max_bits)])).alias("slot", "bits"),
        "fingerprint",
    )
    key = ["slot", "bits", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, group in whole_groups(batches, key):
            yield _group_links(group, rows["fingerprint"].to_numpy().view(np.uint64), max_bits)

    groups = meeting_blocks(filed, ["slot", "bits"], "fingerprint", _BLOCK).drop("own")
    return grouped(groups, key).mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links,
    the row's own included.  Null, empty and blank texts have fingerprint 0
    and are linked like any other; repeated rows come out as often as they
    come in; an empty table gives an empty result.  Other columns are ignored.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        prints = pd.Series([simhash(t, shingle) for t in texts], dtype="int64")
        release_memory()
        return prints

    prints = stored(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col).cast("binary")).alias("fingerprint")), "fingerprints"
    )
    firsts = to_join(stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprints"))
    links = stored(fingerprint_links(firsts, max_bits).distinct(), "links")
    for end in ("a", "b"):
        links = links.join(firsts.select(F.col("fingerprint").alias(end), F.col("first").alias(f"{end}_id")), end)
    parts = connected_components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    named = stored(
        firsts.join(parts.withColumnRenamed("node", "first"), "first", "left").select(
            "fingerprint", F.coalesce("component", "first").alias("component_id")
        ),
        "components",
    )
    return prints.join(to_join(named), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
