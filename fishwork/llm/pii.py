"""Personal data in texts: fixed patterns, and a classifier that learns without labels.

E-mail and IP addresses, card and phone numbers that fit strict patterns are
always spans.  Numbers and keys that fall short of them (a mistyped card
number, a phone number without its plus sign, an access token) are candidates.
Several labelers vote on each candidate, each from its own angle: its shape,
lists of known beginnings, its check digit or usual length and the words
before it.  Expectation-maximisation over all votes in the corpus estimates how
far each labeler can be trusted with each kind, and the resulting probabilities
train the classifier that decides about candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.llm.learning import sigmoid
from fishwork.llm.workers import release_memory

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A run of digits is tried once, from its start.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

# Candidates: numbers of nine digits or more with the usual marks between them, and long mixed words.
_NUMBER = re.compile(r"(?<![0-9A-Za-z.])[(]?[0-9](?:[ ().-]{0,2}[0-9]){8,18}(?![0-9A-Za-z])")
_KEY = re.compile(r"(?<![0-9A-Za-z_])(?=[A-Za-z_]{0,40}[0-9])[0-9A-Za-z_]{20,128}(?![0-9A-Za-z_])")

# First digits of card numbers, by issuer network.
CARD_STARTS = (
    *("34", "37"),  # American Express
    *("300", "301", "302", "303", "304", "305", "36", "38", "39"),  # Diners Club
    *("6011", "644", "645", "646", "647", "648", "649", "65"),  # Discover
    *("352", "353", "354", "355", "356", "357", "358"),  # JCB
    *("51", "52", "53", "54", "55", "222", "223", "224", "225", "226", "227", "228", "229", "23", "24", "25", "26", "27"),  # Mastercard
    *("62", "81"),  # UnionPay
    "4",  # Visa
)
# Country calling codes of one or two digits, and the first two digits of those with three.
CALLING_CODES = (
    *("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49"),
    *("51", "52", "53", "54", "55", "56", "57", "58", "60", "61", "62", "63", "64", "65", "66", "81", "82", "84", "86"),
    *("90", "91", "92", "93", "94", "95", "98"),
    *("21", "22", "23", "24", "25", "26", "29", "35", "37", "38", "42", "50", "59", "67", "68", "69", "80", "85", "87", "88", "96", "97", "99"),
)
# Digits of phone numbers without a plus sign: dialled from abroad, from within a country, or in North America.
_DIALLED = re.compile(r"(?:00|011)(?:" + "|".join(CALLING_CODES) + r")[0-9]{6,}|0[1-9][0-9]{7,9}|1?[2-9][0-8][0-9][2-9][0-9]{6}")
# How the access tokens of common services begin.
TOKEN_STARTS = (
    *("AKIA", "ASIA"),  # Amazon Web Services
    *("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_"),  # GitHub
    *("AIza", "ya29"),  # Google
    "hf_",  # Hugging Face
    "npm_",  # npm
    *("shpat_", "shpss_"),  # Shopify
    *("sk_live_", "sk_test_", "pk_live_", "pk_test_", "rk_live_", "whsec_"),  # Stripe
)
# Words that announce a kind of personal data, and words that announce other numbers.
CONTEXT = {
    "card": {"card", "visa", "mastercard", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "call", "fax", "mobile", "telefon", "teléfono", "téléphone"},
    "secret": {"token", "key", "secret", "password", "passwd", "api", "auth", "bearer"},
}
OTHER_NUMBERS = {"isbn", "issn", "order", "invoice", "page", "version", "sha", "commit", "doi", "$", "€", "£"}
_WORD = re.compile(r"[^\W_]+|[$€£]")
_CONTEXT_CHARS = 24


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for domain in _DOMAIN.finditer(text):
        # The part before the @ goes back as far as its characters do, but not into the span before.
        start = domain.start()
        while start > done and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what fits the strict patterns, by start and kind."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.group().split(".")):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGITS.findall(match.group())) <= 15:
            spans.append(("phone", *match.span()))
    return sorted(spans, key=_order)


def _order(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


@dataclass(frozen=True)
class Candidate:
    """A possible span: its kind, the labelers' ``votes`` (1 for, -1 against, 0 for none) and its ``shape``."""

    kind: str
    start: int
    end: int
    votes: tuple[int, ...]
    shape: int


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[Candidate]:
    """Possible spans outside of those already ``taken``."""
    found = []
    used = bytearray(len(text))
    for _, start, end in taken:
        used[start:end] = b"\1" * (end - start)
    for pattern in (_NUMBER, _KEY):
        for match in pattern.finditer(text):
            start, end = match.span()
            if 1 not in used[start:end]:
                used[start:end] = b"\1" * (end - start)
                found.append(_voted(text, start, end, pattern is _KEY))
    return found


def _voted(text: str, start: int, end: int, is_key: bool) -> Candidate:
    span = text[start:end]
    digits = "".join(_DIGITS.findall(span))
    dialled = _DIALLED.fullmatch(digits) is not None
    kind = "secret" if is_key and digits != span else "card" if len(digits) >= 12 and not dialled else "phone"
    before = set(_WORD.findall(text[max(0, start - _CONTEXT_CHARS) : start].lower()))
    if kind == "secret":
        mixed = min(len(digits), len(span) - len(digits)) * 4 >= len(span)
        pattern, listed = (1 if mixed else -1), (1 if span.startswith(TOKEN_STARTS) else 0)
        check = 1 if len(span) in (32, 40, 64) else 0
    elif kind == "card":
        pattern = 1 if len(digits) in (15, 16) else -1
        listed, check = (1 if digits.startswith(CARD_STARTS) else -1), (1 if passes_luhn(digits) else 0)
    else:
        pattern = 1 if len(digits) >= 10 and not span.isdigit() else -1
        listed, check = (1 if dialled else -1), 0
    told = 1 if before & CONTEXT[kind] else -1 if before & OTHER_NUMBERS else 0
    return Candidate(kind, start, end, (pattern, listed, check, told), min(len(digits), 20))


@dataclass
class SpanClassifier:
    """Logistic regression over a candidate's kind, its number of digits and the votes, which count by kind.

    ``trust`` says how often each labeler is right about each kind.
    """

    weights: np.ndarray
    trust: dict[str, np.ndarray]

    def accepts(self, candidate: Candidate) -> bool:
        return float(_traits([(candidate.kind, candidate.shape, candidate.votes)])[0] @ self.weights) > 0


def _traits(seen: list[tuple[str, int, tuple[int, ...]]]) -> np.ndarray:
    rows = np.zeros((len(seen), len(KINDS) * (1 + 3 * 4) + 21))
    for row, (kind, shape, votes) in zip(rows, seen):
        row[KINDS.index(kind)] = row[len(KINDS) + shape] = 1
        for i, vote in enumerate(votes):
            row[len(KINDS) + 21 + 3 * (4 * KINDS.index(kind) + i) + vote + 1] = 1
    return rows


def reliabilities(
    votes: np.ndarray, counts: np.ndarray, expected: np.ndarray | float = 0.75, rounds: int = 50
) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right, and each vote pattern's probability of personal data, by expectation-maximisation.

    ``votes`` has a row per pattern that occurs ``counts`` times.  Labelers are
    taken to be right more often than not; one with few votes stays near ``expected``.
    """
    expected = np.broadcast_to(expected, votes.shape[1:])
    right, share = expected, 0.5
    for _ in range(rounds):
        trust = np.log(right / (1 - right))
        p = sigmoid(votes @ trust + np.log(share / (1 - share)))
        agreed = np.where(votes == 1, p[:, None], np.where(votes == -1, 1 - p[:, None], 0)) * counts[:, None]
        cast = (votes != 0) * counts[:, None]
        right = np.clip((agreed.sum(axis=0) + 4 * expected) / (cast.sum(axis=0) + 4), 0.55, 0.95)
        share = np.clip((p @ counts + 1) / (counts.sum() + 2), 0.05, 0.95)
    return right, p


def reliabilities_by_kind(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """:func:`reliabilities` for each of the ``kinds`` by itself, drawn toward those over all kinds where votes are few."""
    overall, p = reliabilities(votes, counts)
    trust = {}
    for kind in np.unique(kinds).tolist():
        own = kinds == kind
        trust[kind], p[own] = reliabilities(votes[own], counts[own], overall)
    return trust, p


def fit(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Learn from the votes on all candidates in ``docs``; without any, nothing is accepted."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen = [(c.kind, c.shape, *c.votes) for t in rows["text"] for c in candidates(t, strict_spans(t))]
            yield pd.DataFrame(seen, columns=["kind", "shape", "v0", "v1", "v2", "v3"])

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cast = texts.mapInPandas(tally, "kind string, shape int, v0 int, v1 int, v2 int, v3 int")
    # Few combinations exist, however many candidates there are.
    patterns = sorted(tuple(row) for row in cast.groupBy(*cast.columns).agg(F.count("*")).collect())
    traits = _traits([(p[0], p[1], p[2:6]) for p in patterns])
    weights, trust = np.zeros(traits.shape[1]), {}
    if patterns:
        counts = np.array([p[6] for p in patterns], float)
        trust, wanted = reliabilities_by_kind(np.array([p[0] for p in patterns]), np.array([p[2:6] for p in patterns]), counts)
        share = counts / counts.sum()
        for _ in range(2000):
            weights += traits.T @ ((wanted - sigmoid(traits @ weights)) * share) - 1e-4 * weights
    return SpanClassifier(weights, trust)


def find_spans(text: str, classifier: SpanClassifier) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, strict)`` of all personal data in a text, by start and kind."""
    strict = strict_spans(text)
    more = [(c.kind, c.start, c.end) for c in candidates(text, strict) if classifier.accepts(c)]
    return [(*s, True) for s in strict] if not more else sorted([(*s, True) for s in strict] + [(*s, False) for s in more], key=_order)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, text_col: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with the personal data of each text in ``into`` (which replaces a column of that name).

    Spans have a ``kind``, a ``start`` and an ``end`` in code points, and say
    if they fit a ``strict`` pattern.  A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("array<struct<kind string, start long, end long, strict boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "strict")
        return pd.Series([[dict(zip(names, s)) for s in find_spans(t, shared.value)] for t in texts], dtype=object)

    return docs.withColumn(into, find(F.coalesce(F.col(text_col), F.lit(""))))


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """``text`` with each span, or group of spans that overlap, replaced by its kind in angle brackets."""
    parts, done = [], 0
    for start, end, kind in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` masked; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        clean = pd.Series(
            [t if t is None else masked(t, [(s[1], s[2], s[0]) for s in find_spans(t, shared.value)]) for t in texts], dtype=object
        )
        release_memory()
        return clean

    return docs.withColumn(text_col, mask(text_col))
