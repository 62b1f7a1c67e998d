"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the vectors at random onto pairs of
8-dimensional spaces and names a vector by the nearest points of the E8
lattice, the densest packing of 8 dimensions.  Close vectors mostly fall into
the same or a neighbouring cell, so each vector is filed under its own cell
and under the neighbours it lies nearest to.  Vectors that meet in a cell are
linked if their cosine, in double precision, reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fishwork.llm.blocks import grouped, meeting_blocks, whole_groups
from fishwork.llm.components import connected_components
from fishwork.llm.storage import stored

# Vectors of a block of a cell; fuller cells are split.
_BLOCK = 1024
# In groups of up to this many vectors, pairs are compared together with those of other groups.
_SMALL = 12
# Vectors of a larger group that are compared with the others at a time.
_SLICE = 64


def lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row: all whole or all half numbers, with an even sum."""

    def even_whole(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        rest = y - point
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        worst = np.abs(rest[odd]).argmax(axis=1)
        point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
        return point

    whole, half = even_whole(x), even_whole(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


@cache
def lattice_steps() -> np.ndarray:
    """The 240 steps from a lattice point to its nearest neighbours."""
    whole = [v for v in product((-1, 0, 1), repeat=8) if np.abs(v).sum() == 2]
    half = [v for v in product((-0.5, 0.5), repeat=8) if sum(v) % 2 == 0]
    return np.array(whole + half)


def cell_names(vectors: np.ndarray, tables: int, probes: int, width: float, seed: int = 7) -> np.ndarray:
    """``(vector, table, 1 + 2 * probes)`` cell numbers: the own cell first, then its neighbours.

    A cell is a pair of lattice points; a neighbour differs in one of them.
    """
    rng = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    names = np.zeros((len(unit), tables, 1 + 2 * probes), np.int64)
    for table in range(tables):
        parts, near = [], []
        for _ in range(2):
            x = unit @ (rng.normal(size=(vectors.shape[1], 8)) / width)
            mix = rng.integers(1, 1 << 62, 8, dtype=np.int64) * 2 + 1
            point = lattice_point(x)
            first = np.argpartition((point - x) @ lattice_steps().T, probes, axis=1)[:, :probes]
            # Twice a lattice point is whole; the sums wrap around.
            own = (2 * point).astype(np.int64) @ mix
            parts.append(own)
            near.append(own[:, None] + ((2 * lattice_steps()).astype(np.int64) @ mix)[first])
        names[:, table, 0] = parts[0] + parts[1]
        names[:, table, 1 : 1 + probes] = near[0] + parts[1][:, None]
        names[:, table, 1 + probes :] = parts[0][:, None] + near[1]
    return names


def _usable(vector: str) -> F.Column:
    """Whether a vector has only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _close_pairs(
    group: np.ndarray, home: np.ndarray, own: np.ndarray, unit: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs within a group whose cosine reaches ``threshold``, each pair once.

    One of the two is at home in the cell.  In a group of two blocks, only
    pairs across them count: the others meet in the group of their own block.
    """
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(starts, append=len(group))
    small = np.repeat(sizes <= _SMALL, sizes)
    across = np.repeat(np.minimum.reduceat(own, starts) < np.maximum.reduceat(own, starts), sizes)
    for step in range(1, min(_SMALL, len(group))):
        i = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]) & (home[:-step] | home[step:]))
        i = i[~across[i] | (own[i] != own[i + step])]
        i = i[np.einsum("ij,ij->i", unit[i], unit[i + step]) >= threshold]
        yield i, i + step
    for start, size in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
        at = np.arange(start, start + size)
        mine = at[home[at]]
        for first in range(0, len(mine), _SLICE):
            a, b = np.nonzero(unit[mine[first : first + _SLICE]] @ unit[at].T >= threshold)
            a, b = mine[first + a], at[b]
            once = (a != b) & (~home[b] | (a < b)) & (~across[a] | (own[a] != own[b]))
            yield a[once], b[once]


def _newly_met(cells: np.ndarray, a: np.ndarray, b: np.ndarray, slot: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Which pairs have not met before ``cell`` of table ``slot``: in no earlier table, nor in a lower cell of this one."""
    new = np.ones(len(a), bool)
    for table in range(slot.max(initial=-1) + 1):
        at = np.flatnonzero(new & (slot >= table))
        one, other = cells[a[at], table], cells[b[at], table]
        for host, guest in ((one, other), (other, one)):
            earlier = (slot[at] > table) | (host[:, 0] < cell[at])
            new[at[earlier & (guest == host[:, :1]).any(axis=1)]] = False
    return new


def _join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows that pairs ``(a, b)`` connect the same ``root``, the first of them."""
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def file_vectors(vectors: DataFrame, tables: int = 8, probes: int = 4, width: float = 2.0) -> DataFrame:
    """``vectors`` with the numbers of the cells that each ``vector`` is filed under, table by table, in ``cells``.

    With the default tables, at least 19 of 20 pairs at a cosine of 0.93 meet
    in some cell, and nearly all closer ones.
    """

    @F.pandas_udf("array<array<long>>")
    def cells(batch: pd.Series) -> pd.Series:
        named = [None] * len(batch)
        for at in batch.groupby(batch.map(len).to_numpy()).indices.values():
            names = cell_names(np.stack(batch.to_numpy()[at]).astype(float), tables, probes, width)
            for i, own in zip(at, names):
                named[i] = list(own)
        return pd.Series(named, dtype=object)

    return vectors.withColumn("cells", cells("vector"))


def cosine_neighbours(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``(id, others, near)``: how many rows each vector is linked to, in parts to be summed, and a vector connected to it.

    ``vectors(id, label, vector, copies, cells)`` come from :func:`file_vectors`;
    each stands for ``copies`` rows.  Two are linked if their labels are equal
    and their cosine is ``threshold`` or more.  A pair counts only in the
    first cell where it meets.  Rows ``(id, near)`` connect all that is
    linked, and there are never more of them than filed vectors, however many
    pairs a group has.
    """
    filed = vectors.select("id", "label", F.posexplode("cells").alias("slot", "names")).select(
        "id", "label", "slot", F.posexplode("names").alias("place", "cell")
    )
    filed = filed.select("id", "label", "slot", "cell", (F.col("place") == 0).alias("home"))
    key = ["label", "slot", "cell", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, group in whole_groups(batches, key):
            for at in rows.groupby(rows["vector"].map(len).to_numpy()).indices.values():
                same = rows.iloc[at]
                unit = np.stack(same["vector"].to_numpy()).astype(float)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                cells = np.stack([np.stack(own) for own in same["cells"]])
                ids, slot, cell, home, own, copies = (same[c].to_numpy() for c in ("id", "slot", "cell", "home", "own", "copies"))
                others, root = np.zeros(len(same), np.int64), np.arange(len(same))
                for a, b in _close_pairs(group[at], home, own, unit, threshold):
                    new = _newly_met(cells, a, b, slot[a], cell[a])
                    a, b = a[new], b[new]
                    np.add.at(others, a, copies[b])
                    np.add.at(others, b, copies[a])
                    _join_up(root, a, b)
                linked = others > 0
                yield pd.DataFrame({"id": ids[linked], "others": others[linked], "near": ids[root[linked]]})

    met = meeting_blocks(filed, ["label", "slot", "cell"], "id", _BLOCK, F.col("home"))
    return grouped(met.join(vectors.drop("label"), "id"), key).mapInPandas(compare, "id long, others long, near long")


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
) -> DataFrame:
    """``(<id_col>, n_links, component_id, kept)`` for every row of ``embeddings``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest id that can be reached over links and ``kept`` marks the row
    that has it.  A row with a null label, or with a vector that is null,
    zero or has null or non-finite components, links with nothing.  Rows with
    equal labels and vectors are compared once and then counted in full, so
    copies in any number cost nothing.  Vectors of different lengths are not
    linked.  Other columns are ignored.
    """
    rows = embeddings.select(
        F.col(id_col).alias("id"),
        F.col(label_col).alias("label"),
        F.when(_usable(vector_col) & F.col(label_col).isNotNull(), F.col(vector_col)).alias("vector"),
    )
    alone = rows.where("vector is null").select(
        F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
    )
    usable = rows.where("vector is not null")
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = stored(file_vectors(classes), "vector_classes")
    near = stored(cosine_neighbours(classes, threshold), "vector_neighbours")
    linked = near.groupBy("id").agg(F.sum("others").alias("others"))
    parts = connected_components(near.select(F.col("id").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "id")
    found = stored(
        classes.join(linked, "id", "left").join(parts, "id", "left").select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        ),
        "vector_classes",
    )
    return usable.join(found, ["label", "vector"]).select(
        F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    ).unionByName(alone)
