"""Toxic texts, found by a small convolutional network trained here in numpy.

Words are hashed to embeddings, to which their first letters add, so that the
forms of a word are alike.  Filters over one, two and three words slide over
the whole text, and each filter's highest response counts.  How high the
network's answer must be depends on the language, which is told from the words
of the text itself; scores are shifted so that 0.5 is the bar in each language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.llm.learning import bounded_sample, sigmoid, word_hashes
from fishwork.llm.workers import release_memory

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 8, 6, (1, 2, 3)
# Labelled texts of each class that the network learns from, at most.
SAMPLE = 2500


def word_ids(text: str) -> np.ndarray:
    """The two embeddings that add up to each word's: its own, and that of its first letters."""
    ids = (word_hashes(text) >> np.uint64(49)).astype(np.int64)
    return ids + np.array([0, BUCKETS // 2])


@dataclass
class ToxicityModel:
    """A trained network; ``language`` and ``bars`` hold the log-frequencies of words and the bar per language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    language: np.ndarray
    bars: np.ndarray

    def pooled(self, ids: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's highest response, and at which word it was."""
        words = np.zeros((max(len(ids), WIDTHS[-1]), SIZE))
        words[: len(ids)] = self.embeddings[ids].sum(axis=1)
        best, seen = [], []
        for width, filters in zip(WIDTHS, self.filters):
            response = sum(words[i : len(words) - width + 1 + i] @ filters[i] for i in range(width))
            at = response.argmax(axis=0)
            best.append(response[at, np.arange(FILTERS)])
            seen.append(at)
        return np.maximum(np.concatenate(best), 0), seen

    def answer(self, ids: np.ndarray) -> float:
        return float(self.pooled(ids)[0] @ self.weights + self.bias)

    def language_of(self, ids: np.ndarray) -> int:
        return int(self.language[ids].sum(axis=(0, 1)).argmax())

    def score(self, text: str) -> float:
        ids = word_ids(text)
        return float(sigmoid(self.answer(ids) - self.bars[self.language_of(ids)]))


def train(
    texts: list[str],
    toxic: list[int],
    languages: list[str | None],
    epochs: int = 6,
    rate: float = 0.2,
    unseen: float = 0.3,
    seed: int = 1,
) -> ToxicityModel:
    """Learn from labelled texts, from random embeddings and filters on.

    Each time a text is shown, a share ``unseen`` of its words is left out, so
    that the network can't rely on one word of it.  Steps get shorter the more
    a weight has moved, which lets rare words learn as fast as common ones.
    With fewer than two classes, every text gets the score of the one class there is.
    """
    rng = np.random.default_rng(seed)
    ids, labels = [word_ids(t) for t in texts], np.array(toxic, float)
    kinds = sorted({x for x in languages if x is not None}) or [""]
    spoken = np.ones((BUCKETS, len(kinds)))
    for own, kind in zip(ids, languages):
        if kind is not None:
            np.add.at(spoken[:, kinds.index(kind)], own, 1)
    model = ToxicityModel(
        embeddings=rng.normal(0, 0.1, (BUCKETS, SIZE)),
        filters=[rng.normal(0, 0.5 / np.sqrt(width), (width, SIZE, FILTERS)) for width in WIDTHS],
        weights=np.full(len(WIDTHS) * FILTERS, 0.3),
        bias=-1.0,
        language=np.log(spoken / spoken.sum(axis=0)),
        bars=np.zeros(len(kinds)),
    )
    if len(set(toxic)) < 2:
        model.weights[:] = 0
        model.bias = 5.0 if toxic and toxic[0] else -5.0
        return model
    # A part of the texts sets the bars and is not learned from.
    aside = np.arange(len(ids)) % 5 == 0
    learned = np.flatnonzero(~aside)
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    # Squares of all changes so far, by which later steps are shortened.
    moved_words, moved_filters = np.full(BUCKETS, 1e-4), [np.full(f.shape, 0.01) for f in model.filters]
    moved_weights, moved_bias = np.full(len(model.weights), 0.1), 0.1
    for i in np.concatenate([rng.permutation(learned) for _ in range(epochs)]):
        shown = ids[i][rng.random(len(ids[i])) >= unseen]
        pooled, seen = model.pooled(shown)
        error = (sigmoid(pooled @ model.weights + model.bias) - labels[i]) * balance[i]
        back = (error * model.weights * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
        moved_weights += (error * pooled) ** 2
        moved_bias += error**2
        model.weights -= rate * error * pooled / np.sqrt(moved_weights)
        model.bias -= rate * error / np.sqrt(moved_bias)
        for width, filters, moved, at, own in zip(WIDTHS, model.filters, moved_filters, seen, back):
            for place in range(width):
                real = (at + place < len(shown)) & (own != 0)
                words = shown[at[real] + place]
                for_words = own[real, None] * filters[place][:, real].T
                for_filters = (own[real, None] * model.embeddings[words].sum(axis=1)).T
                moved[place][:, real] += for_filters**2
                filters[place][:, real] -= rate * for_filters / np.sqrt(moved[place][:, real])
                np.add.at(moved_words, words, (for_words**2).mean(axis=1)[:, None])
                np.subtract.at(model.embeddings, words, rate * for_words[:, None] / np.sqrt(moved_words[words])[:, :, None])
    answers = np.array([model.answer(own) for own in ids])
    told = np.array([model.language_of(own) for own in ids])
    whole = _bar(answers[aside], labels[aside])
    for k in range(len(kinds)):
        mine = aside & (told == k)
        # Languages with few toxic texts lean on the bar of all.
        n = labels[mine].sum()
        model.bars[k] = (n * _bar(answers[mine], labels[mine], whole) + 10 * whole) / (n + 10)
    return model


def _bar(answers: np.ndarray, labels: np.ndarray, default: float = 0.0) -> float:
    """The middle of the gap between answers that parts the classes with the fewest errors."""
    if len(set(labels)) < 2:
        return default
    order = np.argsort(answers)
    answers, labels = answers[order], labels[order]
    errors = np.concatenate(([0], np.cumsum(labels))) + np.concatenate((np.cumsum((1 - labels)[::-1])[::-1], [0]))
    edges = np.concatenate(([answers[0] - 1], answers, [answers[-1] + 1]))
    best = np.flatnonzero(errors == errors.min())
    widest = best[np.argmax((edges[1:] - edges[:-1])[best])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic"
) -> ToxicityModel:
    """Train on at most :data:`SAMPLE` texts of each class, picked by a hash of their ids.

    Rows without a text or label are not learned from.
    """
    rows = []
    for label in (0, 1):
        known = bounded_sample(labels.where(F.col(label_col) == label).select(F.col(id_col).alias("id")), "id", SAMPLE)
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null")
        rows += [(r["id"], r["text"], label, r["lang"]) for r in bounded_sample(texts.join(F.broadcast(known), "id", "left_semi"), "id", SAMPLE).collect()]
    # Mixed, so that both classes are in every part.
    rows.sort(key=lambda r: (r[0] * 2654435761 % (1 << 32), r[0]))
    model = train([r[1] for r in rows], [r[2] for r in rows], [r[3] for r in rows])
    del rows
    release_memory()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``score_col`` (which replaces a column of that name): 0.5 and more is toxic.

    Only the text counts; a null text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scores = pd.Series([shared.value.score(t or "") for t in texts], dtype=float)
        release_memory()
        return scores

    return docs.withColumn(score_col, score(text_col))
