"""BPE tokenization by walking a trie of the distinct words.

The words of a batch form a trie.  Sorted, they are its leaves in depth-first
order, so the walk goes from one word to the next and keeps what both share.
The state of a prefix is the last token of its encoding: it is the one token
that ends the prefix and would not have merged, at any point of the merging,
with the encoding before it.  A state depends only on the states above it, so
a prefix shared by many words is encoded once, and a word's tokens are read
back from its last state.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fishwork.llm.workers import release_memory

# White space that separates words in every tokenizer; rarer kinds are left to the tokenizer's own rules.
_CHUNK = re.compile(r"[^ \t\r\n]+")
# Rows given back at a time, so that a task holds few results.
_SLICE_ROWS = 500
# Characters of text encoded together.
_GROUP_CHARS = 1_000_000
# Characters of a chunk or word that is kept, and pairs of tokens that are kept, at most.
_KEPT_CHARS, _KEPT_PAIRS = 40, 400_000


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class BpeCodec:
    """Encodes and decodes as the tokenizer described by ``spec``, a ``tokenizers`` JSON file's text.

    The tokenizer must be a BPE model with a word-end suffix that drops white
    space.  Special tokens written out in a text are encoded as such.  Up to
    about ``kept_chunks`` encoded chunks of text are kept for the texts after
    them: more take less time and more memory.
    """

    def __init__(self, spec: str, kept_chunks: int = 100_000):
        self.kept_chunks = kept_chunks
        described = json.loads(spec)
        model = described["model"]
        whole = Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer = whole.normalizer, whole.pre_tokenizer
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        vocab = model["vocab"]
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in chain(vocab.items(), self.special.items()):
            self.tokens[i] = token
        # Order of merging, and the two parts of each merged token; -1 for single symbols.
        self.order = [-1] * len(self.tokens)
        self.parts = [(-1, -1)] * len(self.tokens)
        self.merges: dict[tuple[int, int], int] = {}
        for order, (left, right) in enumerate(model["merges"]):
            pair, merged = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = order
            self.order[merged], self.parts[merged] = order, pair
        # Tokens that merging arrives at, by text; others never occur.
        self.ids = {t: i for t, i in vocab.items() if self.order[i] < 0}
        for order, (left, right) in enumerate(model["merges"]):
            if left in self.ids and right in self.ids and self._apart(self.ids[left], self.ids[right], order):
                self.ids[left + right] = vocab[left + right]
        self.longest = max(map(len, self.ids))
        self.lengths = list(map(len, self.tokens))
        # As found so far: whether two tokens, as one number, can follow each other; the token that ended a
        # prefix or a word after a shorter prefix's token and one more character; the ids of chunks of text and of words.
        self.apart: dict[int, bool] = {}
        self.usual: dict[tuple[int, str], int] = {}
        self.usual_last: dict[tuple[int, str], int] = {}
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def _apart(self, a: int, b: int, limit: int) -> bool:
        """Whether neighbours ``a`` and ``b`` form without merging across their border before merge number ``limit``.

        Goes back in time, undoing the later merge of the two first.  The
        parts that face each other would merge if their merge comes before
        those that used them up; of equal merges, the left one comes first.
        """
        order, used_a, used_b = self.order, limit, limit
        while True:
            merge = self.merges.get((a, b), limit)
            if merge < used_a and merge <= used_b:
                return False
            if order[a] > order[b]:
                used_a, a = order[a], self.parts[a][1]
            elif order[b] >= 0:
                used_b, b = order[b], self.parts[b][0]
            else:
                return True

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each word, given in the tokenizer's own alphabet, packed as 32-bit numbers."""
        ids, apart, lengths, suffix, size = self.ids, self.apart, self.lengths, self.suffix, len(self.tokens)
        encoded = {}
        states, previous = [-1], ""
        for word in sorted(words):
            shared = 0
            for mine, other in zip(word, previous):
                if mine != other:
                    break
                shared += 1
            del states[shared + 1 :]
            last = len(word)
            for end in range(len(states), last + 1):
                before = states[-1]
                usual, ending = (self.usual_last, suffix) if end == last else (self.usual, "")
                step = (before, word[end - 1])
                # Only one token fits, so the one that fitted after the same token and character is tried first.
                token = usual.get(step)
                if token is not None:
                    start = end - lengths[token] + len(ending)
                    if start > 0 and apart.get(states[start] * size + token):
                        states.append(token)
                        continue
                for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                    token = ids.get(word[start:end] + ending)
                    if token is None:
                        continue
                    pair = states[start] * size + token
                    fits = apart.get(pair) if start else True
                    if fits is None:
                        fits = apart[pair] = self._apart(states[start], token, len(self.merges))
                    if fits:
                        states.append(token)
                        # The token before reaches as far back, so next time this one's text is the word's as well.
                        if start and end - start <= lengths[before] + 1:
                            usual[step] = token
                        break
            found, end = [states.pop()], len(word) + len(suffix)
            while (end := end - lengths[found[-1]]) > 0:
                found.append(states[end])
            found.reverse()
            encoded[word] = _packed(found)
            previous = word
        return encoded

    def _split(self, chunks: list[str]) -> list[list[int | str]]:
        """The words of each chunk, a text without common white space; special tokens as their ids."""
        text = self.normalizer.normalize_str(" ".join(chunks))
        ends = list(accumulate(len(part) + 1 for part in text.split(" ")))
        if len(chunks) > 1 and (len(ends) != len(chunks) or any(token in text for token in self.special)):
            # Something in here needs care: look for it in halves.
            half = len(chunks) // 2
            return self._split(chunks[:half]) + self._split(chunks[half:])
        found: list[list[int | str]] = [[] for _ in chunks]
        if len(chunks) == 1:
            for part in self.special_pattern.split(chunks[0]):
                if part in self.special:
                    found[0].append(self.special[part])
                else:
                    found[0] += [word for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part))]
            return found
        at = 0
        for word, (start, _) in self.pre_tokenizer.pre_tokenize_str(text):
            while start >= ends[at]:
                at += 1
            found[at].append(word)
        return found

    def _encode_group(self, texts: list[str]) -> Iterator[np.ndarray]:
        chunks = [_CHUNK.findall(text) for text in texts]
        pairs = len(self.apart) + len(self.usual) + len(self.usual_last)
        if max(len(self.known), len(self.known_words)) > self.kept_chunks or pairs > _KEPT_PAIRS:
            self.forget()
        new = list(set(chain.from_iterable(chunks)).difference(self.known))
        new = dict(zip(new, self._split(new))) if new else {}
        # Chunks often differ only in case or punctuation, so words are kept as well.
        ids = self.known_words
        found = self.encode_words({word for words in new.values() for word in words if isinstance(word, str)}.difference(ids))
        ids.update(found)
        for chunk, words in new.items():
            self.known[chunk] = b"".join([ids[word] if isinstance(word, str) else _packed([word]) for word in words])
        # Even rare chunks often come again in later texts; only long ones aren't worth their memory.
        long = [chunk for chunk in new if len(chunk) > _KEPT_CHARS]
        for word in found:
            if len(word) > _KEPT_CHARS:
                del ids[word]
        del new, found
        for own in chunks:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32)
        for chunk in long:
            del self.known[chunk]

    def forget(self) -> None:
        """Let go of what was kept from earlier texts."""
        self.known.clear()
        self.known_words.clear()
        self.apart.clear()
        self.usual.clear()
        self.usual_last.clear()

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        group, chars = [], 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars > _GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' texts with a space between them, as a tokenizer without a decoder writes them."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def decode_all(self, ends: np.ndarray, ids: np.ndarray) -> pa.Array:
        """What :meth:`decode` gives for each text, whose tokens are those of ``ids`` between two of ``ends``."""
        tokens = pa.array(self.tokens, pa.string()).take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")


def load_codec(path: str, kept_chunks: int = 100_000) -> BpeCodec:
    """The codec of a tokenizer file on a disk of the driver; tasks get it as a broadcast."""
    with open(path, encoding="utf-8") as file:
        return BpeCodec(file.read(), kept_chunks)


def encode_texts(
    docs: DataFrame,
    codec: BpeCodec,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
    keep_known: bool = False,
) -> DataFrame:
    """``docs`` with the token ids of ``text_col`` in ``ids_col`` and, if named, the text they decode to in ``decoded_col``.

    Columns of those names are replaced.  A null or blank text has no tokens.
    With ``keep_known``, a worker's next task goes on with the chunks of text
    that the codec keeps: that takes less time, and the memory until another
    job needs the worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)
    new = [c for c in (ids_col, decoded_col) if c]
    carried = docs.select(*[F.col(c) for c in docs.columns if c not in new or c == text_col])
    fields = [f for f in carried.schema.fields if f.name not in new]
    fields.append(T.StructField(ids_col, T.ArrayType(T.IntegerType())))
    if decoded_col:
        fields.append(T.StructField(decoded_col, T.StringType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(at, _SLICE_ROWS)
                ids = list(shared.value.encode(text or "" for text in part.column(text_col).to_pylist()))
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = [part.column(f.name) for f in fields if f.name not in new]
                ids = np.concatenate(ids)
                columns.append(pa.ListArray.from_arrays(ends, ids))
                if decoded_col:
                    columns.append(shared.value.decode_all(ends, ids))
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])
        if not keep_known:
            shared.value.forget()
        release_memory()

    return carried.mapInArrow(encode, T.StructType(fields))


def decode_ids(docs: DataFrame, codec: BpeCodec, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of the token ids in ``ids_col`` in ``text_col``; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(i.tolist()) if i is not None else "" for i in ids], dtype=object)

    return docs.withColumn(text_col, decode(ids_col))
