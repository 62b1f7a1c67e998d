"""Text quality from the text itself and from where it comes from.

A classifier judges each text by its make-up: which characters it uses and how
much it repeats itself.  Sites and their sections have a say too: the share of
good texts at a site is estimated from the classifier's answers there, and
shrunk toward the share over all sites by as much as sites are alike
(empirical Bayes); sections are shrunk toward their site in the same way.  A
site with few texts thus counts for little.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.llm.learning import bounded_sample, sigmoid, word_hashes
from fishwork.llm.storage import stored

# Labelled texts that the classifier learns from, at most.
SAMPLE = 4000
# Kinds of characters: lower case, upper case, digits, spaces, line ends, sentence marks, other marks, beyond ASCII.
_KINDS = np.full(256, 6)
_KINDS[[*range(97, 123)]], _KINDS[[*range(65, 91)]], _KINDS[[*range(48, 58)]] = 0, 1, 2
_KINDS[32], _KINDS[[10, 13]], _KINDS[[*b".,;:'"]], _KINDS[128:] = 3, 4, 5, 7


def make_up(text: str) -> np.ndarray:
    """What the classifier sees of a text: shares of characters, of distinct words and lines, and sizes."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_KINDS[data], minlength=8) / max(1, len(data))
    words = word_hashes(text)[:, 0]
    lines = [line for line in text.split("\n") if line]
    n_words = max(1, len(words))
    return np.array(
        [
            *np.sqrt(shares),
            len(np.unique(words)) / n_words,
            len(set(lines)) / max(1, len(lines)),
            np.log1p(len(words)) / 10,
            np.log1p(len(data) / n_words),
            1.0,
        ]
    )


@dataclass
class QualityModel:
    """A logistic regression over pairs of a text's traits."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def evidence(self, traits: np.ndarray) -> np.ndarray:
        """Log-odds that a text is good."""
        return _pairs((traits - self.mean) / self.scale) @ self.weights


def _pairs(traits: np.ndarray) -> np.ndarray:
    traits = np.clip(traits, -5, 5)
    i, j = np.triu_indices(traits.shape[1])
    return np.concatenate((np.ones((len(traits), 1)), traits, traits[:, i] * traits[:, j]), axis=1)


def train(texts: list[str], good: list[int], steps: int = 25, ridge: float = 1.0) -> QualityModel:
    """Learn from labelled texts by Newton steps.  Without any, every text has even odds."""
    traits = np.stack([make_up(t) for t in texts]) if texts else np.zeros((0, len(make_up(""))))
    mean = traits.mean(axis=0) if texts else np.zeros(traits.shape[1])
    scale = traits.std(axis=0) + 1e-3 if texts else np.ones(traits.shape[1])
    seen, labels = _pairs((traits - mean) / scale), np.array(good, float)
    weights = np.zeros(seen.shape[1])
    for _ in range(steps):
        p = sigmoid(seen @ weights)
        slope = seen.T @ (labels - p) - ridge * weights
        bend = (seen * (p * (1 - p))[:, None]).T @ seen + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return QualityModel(mean, scale, weights)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Train on at most :data:`SAMPLE` labelled texts, picked by a hash of their ids."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).alias("good"))
    known = bounded_sample(known, "id", SAMPLE)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(known), "id").orderBy("id", "text", "good").limit(SAMPLE).collect()
    return train([r["text"] for r in rows], [r["good"] for r in rows])


def _shrunk(groups: DataFrame, parent: F.Column, out: str) -> DataFrame:
    """``groups`` (``n`` texts, of which ``good`` are good) with their share of good texts in ``out``, shrunk toward ``parent``.

    How many texts the parent's share is worth follows from how much the
    groups' shares differ beyond what their sizes explain.
    """
    share, noise = F.col("good") / F.col("n"), parent * (1 - parent)
    seen = groups.where("n > 1").agg(
        F.sum(F.col("n") * (share - parent) ** 2).alias("spread"), F.sum(noise).alias("chance"), F.sum(F.col("n") * noise).alias("most")
    ).first()
    between = max((seen["spread"] or 0.0) - (seen["chance"] or 0.0), 0.0) / max(seen["most"] or 0.0, 1e-9)
    worth = 1 / min(max(between, 1e-4), 1.0)
    return groups.withColumn(out, (F.col("good") + worth * parent) / (F.col("n") + worth))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_cols: Sequence[str] = ("source", "lang"),
) -> DataFrame:
    """``(<id_col>, evidence, site_share, section_share, score)`` for every row of ``docs``.

    ``site_cols`` name the columns of the site and of its section (such as a
    URL's host and first folder).  ``score`` is the probability that the text
    is good: the log-odds of its own ``evidence`` plus those by which its
    section is better than the average.  A null text counts as empty; null
    sites and sections are groups like others.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        traits = [make_up(t or "") for t in texts]
        return pd.Series(shared.value.evidence(np.stack(traits)) if traits else [], dtype=float)

    keys = [F.coalesce(F.concat(F.lit(":"), F.col(c).cast("string")), F.lit("")).alias(k) for c, k in zip(site_cols, ("site", "section"))]
    judged = stored(docs.select(F.col(id_col).alias("id"), *keys, evidence(text_col).alias("evidence")), "evidence")
    good = 1 / (1 + F.exp(-F.greatest(F.least("evidence", F.lit(30.0)), F.lit(-30.0))))
    sections = judged.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum(good).alias("good"))
    sections = stored(sections, "sections")
    total = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    average = min(max(0.5 if total is None else total, 1e-3), 1 - 1e-3)
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    sites = _shrunk(sites, F.lit(average), "site_share").select("site", "site_share")
    shares = _shrunk(sections.join(sites, "site"), F.col("site_share"), "section_share")
    shares = stored(shares.select("site", "section", "site_share", "section_share"), "shares")
    odds = F.log(F.col("section_share") / (1 - F.col("section_share"))) - float(np.log(average / (1 - average)))
    return judged.join(shares, ["site", "section"]).select(
        F.col("id").alias(id_col), "evidence", "site_share", "section_share", (1 / (1 + F.exp(-(F.col("evidence") + odds)))).alias("score")
    )
