"""Mixing the sources of a corpus to target weights.

The words of each source are packed, in document order, into blocks of fixed
length.  The mix is a series of output shards, each a row of slots; every slot
takes one block.  For each shard, the number of slots per source is drawn at
random in proportion to what each source still has to give, so each shard
looks like the whole and the totals come out at the targets.  The slots of a
source are numbered through all shards, and a pseudorandom permutation of its
block numbers says which block each slot takes: every block is used once
before any is used again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fishwork.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# Documents of all sources to a stream, so that no task packs a whole source, and streams numbered in one go.
_STREAM_DOCS = 512
_NUMBERED = 4096
# Slots whose blocks are looked up by one task.
_TASK_SLOTS = 1 << 14


def target_sizes(sizes: Sequence[int], weights: Sequence[float], cap: float = 3.0) -> list[float]:
    """How many words each source gives, so that all give ``sum(sizes)`` together.

    Sources share by weight; none gives more than ``cap`` times its own size,
    and what is over goes to the others by weight.
    """
    total, targets, open_sources = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_sources:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_sources)
        unit = left / sum(weights[i] for i in open_sources)
        over = {i for i in open_sources if unit * weights[i] > cap * sizes[i]}
        for i in open_sources:
            targets[i] = cap * sizes[i] if i in over else unit * weights[i]
        if not over:
            break
        open_sources -= over
    return targets


def shard_counts(slots: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """``(shard, source)`` slot counts: multinomial draws from what each source has left of its ``slots``."""
    rng = np.random.default_rng(seed)
    left = np.array(slots, np.int64)
    counts = np.zeros((shards, len(left)), np.int64)
    for shard in range(shards):
        room = left.sum() // (shards - shard)
        while room:
            draw = np.minimum(rng.multinomial(room, left / left.sum()), left)
            counts[shard] += draw
            left -= draw
            room -= draw.sum()
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1`` for each ``key``, applied to ``index``.

    A Feistel network permutes the numbers of the next even count of bits;
    results that are too large are permuted again until they fit.
    """
    half = np.array([max(1, (int(n - 1).bit_length() + 1) // 2) for n in size], np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    key, value = key.astype(np.uint64), index.astype(np.uint64)
    todo = np.arange(len(value))
    while len(todo):
        high, low = value[todo] >> half[todo], value[todo] & mask[todo]
        for turn in range(4):
            mixed = (low + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            high, low = low, high ^ ((mixed >> np.uint64(32)) & mask[todo])
        value[todo] = (high << half[todo]) | low
        todo = todo[value[todo] >= size[todo].astype(np.uint64)]
    return value.astype(np.int64)


@dataclass(frozen=True)
class MixPlan:
    """How to mix: sources in code point order (null last) get ``weights`` in turn.

    Together they give as many words as the corpus has, none more than ``cap``
    times its own.  ``block_words`` is the length of a block, ``shards`` the
    number of output shards.  The same ``seed`` gives the same mix.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    cap: int = 3
    block_words: int = 128
    shards: int = 64
    seed: int = 1


def _word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _pack(docs: DataFrame, streams: int) -> DataFrame:
    """Where the words of each row start in its stream, for rows with ``id``, ``source`` and ``size``.

    A stream is a share of a source's documents that is packed in one go;
    ``nth`` numbers its rows.
    """
    stream = Window.partitionBy("source", "stream").orderBy("id", "size")
    return (
        docs.withColumn("stream", F.pmod(F.xxhash64("id"), F.lit(streams)))
        .withColumn("nth", F.row_number().over(stream))
        .withColumn("start", F.coalesce(F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )


def _streams(packed: DataFrame, block_words: int) -> DataFrame:
    """Each stream's ``words``, ``blocks`` and the number of its first block within the source."""
    blocks = F.ceil(F.col("words") / block_words)
    streams = packed.groupBy("source", "stream").agg(F.sum("size").alias("words")).withColumn("blocks", blocks)
    streams = streams.withColumn("part", F.floor(F.col("stream") / _NUMBERED))

    def before(*key: str, order: str) -> F.Column:
        earlier = Window.partitionBy(*key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("blocks").over(earlier), F.lit(0))

    parts = streams.groupBy("source", "part").agg(F.sum("blocks").alias("blocks"))
    parts = parts.select("source", "part", before("source", order="part").alias("first"))
    numbered = streams.withColumn("within", before("source", "part", order="stream")).join(parts, ["source", "part"])
    return numbered.select("source", "stream", "words", "blocks", (F.col("first") + F.col("within")).alias("first_block"))


def _draw(streams: DataFrame, plan: MixPlan) -> tuple[DataFrame, DataFrame]:
    """Per source its ``source_size`` and ``target``; and the ``block`` of ``source`` that each ``slot`` of each ``shard`` takes."""
    spark = streams.sparkSession
    # One row per source.
    totals = streams.groupBy("source").agg(F.sum("words"), F.sum("blocks")).collect()
    totals = sorted(totals, key=lambda row: (row[0] == "", row[0]))
    sizes = [row[1] for row in totals]
    targets = target_sizes(sizes, [plan.weights[i % len(plan.weights)] for i in range(len(sizes))], plan.cap)
    # A source's blocks hold a little less than the full length on average.
    slots = [round(row[2] * target / row[1]) if row[1] else 0 for row, target in zip(totals, targets)]
    counts = shard_counts(slots, plan.shards, plan.seed)
    first_slot = np.cumsum(counts, axis=1) - counts
    first_draw = np.cumsum(counts, axis=0) - counts
    draws = [
        (totals[i][0], i, int(totals[i][2]), shard, *(int(n[shard, i]) for n in (first_slot, first_draw, counts)))
        for shard in range(plan.shards)
        for i in np.flatnonzero(counts[shard]).tolist()
    ]
    drawn = spark.createDataFrame(
        draws, "source string, source_no int, blocks long, shard int, first_slot long, first_draw long, n long"
    )

    @F.pandas_udf("long")
    def block(draw: pd.Series, blocks: pd.Series, source_no: pd.Series) -> pd.Series:
        turn = draw // blocks
        return pd.Series(permuted((draw % blocks).to_numpy(), blocks.to_numpy(), (turn * 1009 + source_no).to_numpy() + plan.seed))

    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(_TASK_SLOTS).cast("long")))
    ends = F.least(F.col("part") + _TASK_SLOTS, "n") - 1
    taken = (
        drawn.withColumn("part", parts)
        .repartition(-(-sum(slots) // _TASK_SLOTS) or 1, "source", "shard", "part")
        .withColumn("i", F.explode(F.sequence("part", ends)))
        .select(
            "source",
            block(F.col("first_draw") + F.col("i"), "blocks", "source_no").alias("block"),
            "shard",
            (F.col("first_slot") + F.col("i")).alias("slot"),
        )
    )
    sources = spark.createDataFrame(
        [(row[0], int(row[1]), float(target)) for row, target in zip(totals, targets)],
        "source string, source_size long, target double",
    )
    return sources, taken


def _keyed(docs: DataFrame, id_col: str, source_col: str, text_col: str, *more: F.Column) -> DataFrame:
    """``id``, ``size`` and a ``source`` that is never null: the name after a colon, or nothing for null."""
    source = F.coalesce(F.concat(F.lit(":"), F.col(source_col)), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), source.alias("source"), _word_count(text_col).alias("size"), *more)


def mixed_sizes(
    docs: DataFrame, plan: MixPlan = MixPlan(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """What the mix takes of every row of ``docs``: ``(<id_col>, size, source_size, target, taken)``.

    ``size`` counts the row's words and ``taken`` the words in the mix,
    repeats included.  A null or blank text has size 0 and is never taken.
    Repeated rows are documents of their own.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    sized = stored(_keyed(docs, id_col, source_col, text_col), "sizes")
    packed = stored(_pack(sized, _stream_count(sized)), "packed")
    streams = stored(_streams(packed, plan.block_words), "streams")
    sources, taken = _draw(streams, plan)
    times = stored(taken.groupBy("source", "block").agg(F.count("*").alias("times")), "taken_blocks")
    length = F.lit(plan.block_words)
    nth_block = F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)))
    pieces = (
        packed.where("size > 0")
        .withColumn("at", nth_block)
        .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("at") + 1) * length) - F.greatest("start", F.col("at") * length))
        .join(streams.select("source", "stream", "first_block"), ["source", "stream"])
        .withColumn("block", F.col("first_block") + F.col("at"))
    )
    row = ["source", "stream", "nth"]
    given = pieces.join(times, ["source", "block"]).groupBy(*row).agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return (
        packed.join(given, row, "left")
        .join(F.broadcast(sources), "source")
        .select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
    )


def _stream_count(sized: DataFrame) -> int:
    return max(1, -(-sized.count() // _STREAM_DOCS))


def _cut(text: F.Column, start: F.Column, block_words: int) -> F.Column:
    """``text`` as an array, cut where the blocks of its stream end, if its first word is number ``start`` there.

    White space stays with the word before it, so the pieces make up the text.
    """
    # Short words stand in for those that come before the text in its first block.
    before = (start % block_words).cast("int")
    blocks = F.regexp_extract_all(
        F.concat(F.repeat(F.lit("x "), before), text), F.lit(rf"{SPACE}*+(?:{WORD}+{SPACE}*+){{1,{block_words}}}"), F.lit(0)
    )
    return F.transform(blocks, lambda piece, i: F.when(i == 0, F.substring(piece, 2 * before + 1, F.length(piece))).otherwise(piece))


def _slots_by_stream(streams: DataFrame, taken: DataFrame) -> DataFrame:
    """For each stream an array with the ``(shard, slot)`` pairs that take each of its blocks, in order."""
    last = F.col("blocks") - 1
    blocks = streams.where("blocks > 0").select(
        "source", "stream", "first_block", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("at")
    )
    slots = taken.groupBy("source", "block").agg(F.collect_list(F.struct("shard", "slot")).alias("slots"))
    found = blocks.withColumn("block", F.col("first_block") + F.col("at")).join(slots, ["source", "block"], "left")
    return found.groupBy("source", "stream").agg(F.array_sort(F.collect_list(F.struct("at", "slots")))["slots"].alias("slots"))


def mix(
    docs: DataFrame, plan: MixPlan = MixPlan(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The mixed corpus: a row for each piece of a document in each slot that takes its block.

    Rows have the columns of ``docs``, the text cut to the piece, and
    ``shard`` and ``slot`` (which replace columns of those names).  The
    pieces of a slot make up one block.  Texts are handled as in
    :func:`mixed_sizes`.
    """
    sized = stored(_keyed(docs, id_col, source_col, text_col), "sizes")
    n_streams = _stream_count(sized)
    streams = stored(_streams(_pack(sized, n_streams), plan.block_words), "streams")
    _, taken = _draw(streams, plan)

    doc = F.struct(*[F.col(c) for c in docs.columns if c != text_col])
    rows = _pack(_keyed(docs, id_col, source_col, text_col, F.col(text_col).alias("text"), doc.alias("doc")).where("size > 0"), n_streams)
    first, last = (F.floor(at / plan.block_words).cast("int") for at in (F.col("start"), F.col("start") + F.col("size") - 1))
    # Texts are already dealt by stream, so merging keeps them in place; the slots grow with the corpus and are no broadcast.
    pieces = rows.join(_slots_by_stream(streams, taken).hint("merge"), ["source", "stream"]).select(
        "doc",
        F.explode(
            F.arrays_zip(
                _cut(F.col("text"), F.col("start"), plan.block_words).alias("text"),
                F.slice("slots", first + 1, last - first + 1).alias("slots"),
            )
        ).alias("piece"),
    )
    placed = pieces.select("doc", F.col("piece.text").alias("text"), F.explode("piece.slots").alias("place"))
    kept = [F.col("text").alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "place.shard", "place.slot")
