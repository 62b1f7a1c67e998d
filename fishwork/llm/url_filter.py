"""Allow and block lists for URLs, as cascades of Bloom filters.

A rule names a host with all its subdomains and the start of a path.  The
corpus is read once to find its key universe: every host suffix and path start
in it that could be a rule.  A cascade then holds a list exactly over that
universe.  Its first Bloom filter encodes the listed keys; the second encodes
the unlisted keys that the first lets through by mistake; the third the listed
keys that the second does, and so on until no mistake is left.  Tasks get the
filters, which are as large as the list and not the corpus, and judge their
URLs without a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Keys tell themselves apart by two independent 64-bit hashes.
_HASHES = ("h1", "h2")


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


@dataclass
class BloomFilter:
    """A Bloom filter for ``n`` keys of which other keys pass at about ``rate``; ``salt`` makes filters independent."""

    n: int
    rate: float
    salt: int
    bits: np.ndarray = field(init=False)

    def __post_init__(self):
        per_key = np.log2(1 / self.rate)
        self.hashes = max(1, round(per_key))
        self.bits = np.zeros(max(64, int(np.ceil(self.n * per_key / np.log(2)))), bool)

    def _positions(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        start, step = _mix(h1.astype(np.uint64) + np.uint64(self.salt)), _mix(h2.astype(np.uint64) ^ np.uint64(self.salt))
        turns = np.arange(self.hashes, dtype=np.uint64)
        return _mix(start[:, None] + turns * (step | np.uint64(1))[:, None]) % np.uint64(len(self.bits))

    def add(self, h1: np.ndarray, h2: np.ndarray) -> None:
        self.bits[self._positions(h1, h2)] = True

    def passes(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        return self.bits[self._positions(h1, h2)].all(axis=1)


class Cascade:
    """Exact membership in a list for every key of a universe.

    ``keys`` has the hashes of the universe's keys and whether each is
    ``listed``.  The first filter lets through about as many unlisted keys as
    there are listed ones, so all filters together grow with the list and only
    with the logarithm of the universe.
    """

    def __init__(self, keys: DataFrame):
        self.levels: list[BloomFilter] = []
        n_listed = keys.where("listed").count()
        n_others = keys.count() - n_listed
        # Whose keys the next filter encodes, and who should not pass it.
        encoded, others = keys.where("listed"), keys.where("not listed")
        n, rate = n_listed, min(0.5, max(n_listed, 1) / max(n_others, 1))
        while n:
            level = BloomFilter(n, rate, 1 + len(self.levels))
            for part in encoded.select(*_HASHES).toArrow().to_batches():
                level.add(*(part.column(h).to_numpy(zero_copy_only=False) for h in _HASHES))
            self.levels.append(level)
            mistaken = stored(others.where(_passes(level)), "false_positives")
            encoded, others = mistaken, encoded
            n, rate = mistaken.count(), 0.5

    def has(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Whether each key is listed: the first filter that stops it decides, or else the last one."""
        listed = np.full(len(h1), len(self.levels) % 2 == 1)
        open_keys = np.arange(len(h1))
        for i, level in enumerate(self.levels):
            passed = level.passes(h1[open_keys], h2[open_keys])
            listed[open_keys[~passed]] = i % 2 == 1
            open_keys = open_keys[passed]
        return listed


def _passes(level: BloomFilter) -> F.Column:
    @F.pandas_udf("boolean")
    def passes(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(level.passes(h1.to_numpy(), h2.to_numpy()))

    return passes(*_HASHES)


def url_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of a URL column; both empty without a ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _candidates(rules: Sequence[Rule]) -> F.Column:
    """The keys of ``host`` and ``path`` under which a rule could be listed, as an array.

    Only as many labels of the host and characters of the path are tried as rules have.
    """
    labels = F.split("host", r"\.")
    depths = sorted({rule.host.count(".") + 1 for rule in rules})
    lengths = sorted({len(rule.path) for rule in rules})
    keys = [
        F.when(
            (F.size(labels) >= depth) & (F.length("path") >= length),
            F.concat(F.substring_index("host", ".", -depth), F.substring("path", 1, length)),
        )
        for depth in depths
        for length in lengths
    ]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """``(<id_col>, host, path, rule, verdict)`` for every row of ``pages``.

    The longest rule that fits decides; ``rule`` is its host and path, or null
    where none fits and the verdict is the ``default``: such a URL is on no
    list.  A URL that is null or has no ``://`` has an empty host and path.
    If a key is on both lists, it is blocked.  Other columns are ignored.
    """
    host, path = url_parts(url_col)
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    if not rules:
        return parts.select(F.col("id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    hashes = (F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    universe = parts.select(F.explode(_candidates(rules)).alias("key")).distinct()
    cascades = {}
    for verdict in ("block", "allow"):
        listed = sorted({rule.key for rule in rules if rule.verdict == verdict})
        lists = pages.sparkSession.createDataFrame([(key,) for key in listed], "key string")
        marked = universe.select("key", F.lit(False).alias("listed")).unionByName(lists.withColumn("listed", F.lit(True)))
        cascades[verdict] = Cascade(stored(marked.groupBy("key").agg(F.max("listed").alias("listed")).select(*hashes, "listed"), "url_keys"))
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("struct<rule string, verdict string>")
    def decide(keys: pd.Series, h1: pd.Series, h2: pd.Series) -> pd.DataFrame:
        row = np.repeat(np.arange(len(keys)), keys.map(len))
        tried = pd.DataFrame({"row": row, "rule": [key for own in keys for key in own]})
        each = [np.concatenate([np.zeros(0, np.int64), *h]) for h in (h1, h2)]
        blocked, allowed = (shared.value[verdict].has(*each) for verdict in ("block", "allow"))
        tried["verdict"] = np.where(blocked, "block", "allow")
        tried["length"] = [len(key) for own in keys for key in own]
        fits = tried[blocked | allowed].sort_values("length", kind="stable").drop_duplicates("row", keep="last").set_index("row")
        found = fits[["rule", "verdict"]].reindex(range(len(keys)))
        return found.assign(rule=found["rule"].astype(object).where(found["rule"].notna(), None), verdict=found["verdict"].fillna(default))

    keyed = parts.withColumn("keys", _candidates(rules))
    each = [F.transform("keys", lambda key: F.xxhash64(key)), F.transform("keys", lambda key: F.xxhash64(F.lit(1), key))]
    return keyed.withColumn("found", decide("keys", *each)).select(F.col("id").alias(id_col), "host", "path", "found.rule", "found.verdict")
