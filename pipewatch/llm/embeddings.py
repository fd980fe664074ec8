"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors with cosine c are at squared distance 2 - 2c. A random rotation spreads that distance
over all coordinates, which are then cut into blocks. In at least one block, two near vectors differ
by no more than the block's proportional part. Each block is joined by range: vectors are ordered by
its first coordinate, and only those are compared that differ there by no more than that part's root.
Every pair that passes in some block is verified exactly, in the first block where it passes.

Unrelated vectors of many coordinates pass that range often, so the comparisons grow with the square
of the rows. What is stored does not: each vector is shuffled once and saved once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from pipewatch.llm.blocks import Scratch, link_in_parts
from pipewatch.llm.components import group_summary, merge_groups

COSINE = 0.95
#: Blocks of coordinates after the rotation.
BLOCKS = 4
#: Vectors that are compared at once with each other or with as many of another part.
PART_VECTORS = 8192
#: Rows compared at once; bounds a task's memory.
TILE = 512


def rotation(dim: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(seed)).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def cuts_of(dim: int) -> list[slice]:
    """The blocks of coordinates; as many as there are coordinates, if these are fewer."""
    bounds = np.linspace(0, dim, min(BLOCKS, dim) + 1).astype(int)
    return [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def budgets(dim: int, cosine: float) -> np.ndarray:
    """Each block's part of the squared distance, in proportion to its coordinates."""
    return (2 - 2 * cosine) * np.array([c.stop - c.start for c in cuts_of(dim)]) / dim + 1e-9


def unit(rows: np.ndarray) -> np.ndarray:
    """Scaled to length 1 in double precision; by the largest part first, so that no square overflows."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def link_vectors(x: np.ndarray, part: np.ndarray | None, cosine: float, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links among unit vectors: the weight of each one's partners, and its group as its smallest member.

    With `part`, 0 or 1 for each, only vectors of different parts are compared.
    """
    turned, budget = x @ rotation(x.shape[1]), budgets(x.shape[1], cosine)
    cuts = cuts_of(x.shape[1])
    links, label = np.zeros(len(x), dtype=np.int64), np.arange(len(x))

    def gaps(k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        p, q = turned[a, cuts[k]], turned[b, cuts[k]]
        return (p**2).sum(axis=1)[:, None] + (q**2).sum(axis=1) - 2 * p @ q.T

    for block, cut in enumerate(cuts):
        # One product of these gives squared distances in the block, to about six digits.
        own = turned[:, cut]
        norm, one = (own**2).sum(axis=1, keepdims=True), np.ones((len(x), 1))
        left, right = np.hstack([-2 * own, norm, one]).astype(np.float32), np.hstack([own, one, norm]).astype(np.float32)
        order = np.argsort(own[:, 0], kind="stable")
        rows, columns = (order, order) if part is None else (order[part[order] == 0], order[part[order] == 1])
        place, reach = own[columns, 0], np.sqrt(budget[block]) + 1e-9
        for at in range(0, len(rows), TILE):
            tile = rows[at : at + TILE]
            begin, end = np.searchsorted(place, [own[tile[0], 0] - reach, own[tile[-1], 0] + reach])
            for to in range(at if part is None else begin, end, TILE):
                a, b = tile, columns[to : min(to + TILE, end)]
                rough = left[a] @ right[b].T
                if part is None and to == at:
                    rough[np.tril_indices(len(a), 0, len(b))] = np.inf
                if rough.min() > budget[block] + 1e-5:
                    continue
                near = rough <= budget[block] + 1e-5
                a, b, near = a[near.any(axis=1)], b[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
                near &= gaps(block, a, b) <= budget[block]
                for earlier in range(block):
                    near &= gaps(earlier, a, b) > budget[earlier]
                near &= x[a] @ x[b].T >= cosine
                links[a] += near @ weights[b]
                links[b] += weights[a] @ near
                i, j = np.nonzero(near)
                label = merge_groups(label, a[i], b[j])
    return links, label


def link_embeddings(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """One row per vector: key, n_links (other vectors at `cosine` or more) and component (smallest key that links lead to).

    Vectors that are null, empty, all zero or hold a null or non-finite part link with nothing.
    Vectors of different length are never linked. Keys must be orderable; rows that repeat a key or
    have none count as vectors of their own.
    """
    scratch = Scratch(vectors.sparkSession)
    # Single precision is kept as it is stored; it takes half the space.
    stored, kind = ("float", np.float32) if isinstance(vectors.schema[vector].dataType.elementType, FloatType) else ("double", np.float64)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast(f"array<{stored}>").alias("vector"))
    key_type = rows.schema["key"].dataType.simpleString()

    def usable(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packs the vectors that can link."""
        for batch in batches:
            packed: list[bytes | None] = [None] * len(batch)
            for row, value in enumerate(batch.column(1)):
                if value.is_valid and len(value) and not value.values.null_count:
                    x = value.values.to_numpy()
                    if np.isfinite(x).all() and x.any():
                        packed[row] = x.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["key", "vector"])

    # Equal vectors are one vector from here on, named by a hash of its bytes.
    packed = rows.mapInArrow(usable, f"key {key_type}, vector binary").withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    named = scratch.saved(packed.select("key", "node", F.octet_length("vector").alias("dim")))
    nodes = named.where("node is not null").groupBy("node").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("dim").alias("dim"))
    parts = nodes.groupBy("dim").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    distinct = packed.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    split = distinct.withColumn("dim", F.octet_length("vector")).join(F.broadcast(parts), "dim").withColumn("part", F.pmod("node", "parts").cast("int"))

    def link(table: pa.Table, part: np.ndarray | None) -> pa.Table:
        x = unit(np.frombuffer(b"".join(v.as_py() for v in table["vector"]), dtype=kind).reshape(len(table), -1))
        links, label = link_vectors(x, part, cosine, table["copies"].to_numpy())
        found = np.flatnonzero(links)
        node = table["node"].to_numpy()
        return pa.table({"node": node[found], "links": links[found], "root": node[label[found]]})

    linked = link_in_parts(split, "dim", link, scratch)
    found = group_summary(nodes.select("node", "copies", "least"), linked, scratch)
    joined = named.where("node is not null").select("key", "node").join(found, "node").select("key", "n_links", "component")
    alone = named.where("node is null").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return scratch.finish(joined.unionAll(alone))
