"""The language of a text, by string kernels.

Two texts are as alike as the sets of character runs of two to four letters
that they have in common (the blended spectrum's presence kernel).  Kernel
ridge regression learns one answer per language from a bounded sample; the
Nystrom method expresses it through a few landmark texts.  The answer is
linear in which runs a text has, so a batch is scored with one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.llm.learning import bounded_sample

BUCKETS, LENGTHS = 1 << 15, (2, 3, 4)
# Texts that are learned from, and landmarks among them, at most.
SAMPLE, LANDMARKS = 3000, 300
# Texts scored in one matrix product.
_BATCH = 64
UNKNOWN = "und"


def runs(text: str) -> np.ndarray:
    """The buckets of all runs of letters in ``text``; what isn't a letter counts as a space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    points = np.where((points >= 128) | ((points >= 97) & (points <= 122)), points, np.uint64(32))
    found = []
    for length in LENGTHS:
        run = np.full(max(0, len(points) - length + 1), length, np.uint64)
        for i in range(length):
            run = (run ^ points[i : len(points) - length + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            run ^= run >> np.uint64(29)
        found.append(run >> np.uint64(49))
    return np.concatenate(found).astype(np.int64)


def presence(texts: list[str]) -> np.ndarray:
    """``(text, bucket)``: 1 where a text has a run, scaled so that each row has length 1."""
    found = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in zip(found, texts):
        row[runs(text)] = 1
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """``weights`` has an answer per bucket for each of the ``languages``."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and a score from 0 to 1; unknown, with 0, for texts without a letter."""
        names, scores = [], []
        for at in range(0, len(texts), _BATCH):
            part = [t or "" for t in texts[at : at + _BATCH]]
            answers = presence(part) @ self.weights
            for text, answer in zip(part, answers):
                known = len(self.languages) > 0 and any(map(str.isalpha, text))
                names.append(self.languages[int(answer.argmax())] if known else UNKNOWN)
                scores.append(float(np.clip((answer.max() + 1) / 2, 0, 1)) if known else 0.0)
        return names, scores


def train(texts: list[str], languages: list[str], ridge: float = 0.1, seed: int = 1) -> LanguageModel:
    """Learn to answer 1 for a text's language and -1 for the others."""
    kinds = sorted(set(languages))
    if not kinds:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    wanted = np.where(np.array(languages)[:, None] == np.array(kinds), 1.0, -1.0)
    picked = np.random.default_rng(seed).permutation(len(texts))[:LANDMARKS]
    landmarks = presence([texts[i] for i in picked])
    kernel = np.concatenate([presence(texts[i : i + _BATCH]) @ landmarks.T for i in range(0, len(texts), _BATCH)]).astype(float)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    whiten = vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6])
    mapped = kernel @ whiten
    solved = np.linalg.solve(mapped.T @ mapped + ridge * np.eye(mapped.shape[1]), mapped.T @ wanted)
    return LanguageModel(kinds, (landmarks.T @ (whiten @ solved)).astype(np.float32))


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on at most :data:`SAMPLE` rows with a text and a language, picked by a hash of their ids."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = bounded_sample(known.where("text is not null and lang is not null"), "id", SAMPLE).collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with the column ``into`` (which replaces one of that name): the ``name`` of the language and a ``score``.

    Only the text counts.  The name is ``und`` for a text that is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<name string, score double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"name": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype=float)})

    return docs.withColumn(into, predict(text_col))
