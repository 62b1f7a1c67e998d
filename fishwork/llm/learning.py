"""What the text models share: bounded training samples and hashed words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code points that make up words, in lower case: letters, digits and everything beyond ASCII.
_IN_WORD = np.ones(129, bool)
_IN_WORD[[i for i in range(128) if not chr(i).isalnum()]] = False
_BASE = np.uint64(0x2545F4914F6CDD1D)
_UNBASE = np.uint64(pow(0x2545F4914F6CDD1D, -1, 1 << 64))


def in_fold(id_col: str, folds: int, fold: int) -> F.Column:
    """Whether a row belongs to one of ``folds`` equal shares, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def bounded_sample(rows: DataFrame, id_col: str, n: int) -> DataFrame:
    """``n`` rows at most, picked by a hash of their ids: the same rows in every run."""
    order = (F.xxhash64(id_col), id_col)
    ids = rows.select(id_col).distinct().orderBy(*order).limit(n)
    return rows.join(F.broadcast(ids), id_col, "left_semi").orderBy(*order).limit(n)


def word_hashes(text: str, stem: int = 4) -> np.ndarray:
    """A 64-bit hash of each word of ``text`` and one of its first ``stem`` letters, in order and without regard to case.

    A hash is the difference of two running sums over the text.
    """
    data = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    edges = np.flatnonzero(np.diff(_IN_WORD[np.minimum(data, 128)].view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    powers = np.cumprod(np.full(len(data), _BASE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)))
    ends = np.stack((ends, np.minimum(ends, starts + stem)), axis=1)
    hashes = (sums[ends] - sums[starts][:, None]) * np.cumprod(np.full(len(data), _UNBASE))[starts][:, None]
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))
