"""Corpus-wide comparison of 64-bit codes in blocks of rows.

Documents are dealt into blocks of bounded size. Each block sends every distinct code once, split by
code over groups of bounded size, and is told which of its codes other blocks hold too. A code that
a third of all documents share thus costs one entry for each block, not one for each document.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pipewatch.session import fresh_work_dir

#: Bytes of text in a block, and of codes in a group. A task holds a few times as much in memory.
BLOCK_BYTES = 12 << 20
GROUP_BYTES = 16 << 20


#: Lets Spark delete the shuffle files of a finished query at once, not when its driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: For tables with large rows: it reads a page piece by piece, where the default codec holds it whole outside the heap.
SCRATCH_CODEC = {"spark.sql.parquet.compression.codec": "zstd"}


#: Large rows go to a Python function of batches some at a time: what is under way is held several times over.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "256", "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def _write(df: DataFrame, path: str, settings: dict[str, str]) -> None:
    """Writes a table that is read from its files afterwards, and frees the disk of the shuffles behind it."""
    conf = df.sparkSession.conf
    settings = {FREE_SHUFFLES: "true"} | settings
    before = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes an intermediate table to the shared work folder, so that it is computed once and survives lost executors."""
    path = fresh_work_dir(df.sparkSession, name)
    _write(df, path, {})
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one job, in a folder that goes when the job's result is saved."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path, self.tables = spark, fresh_work_dir(spark, "scratch"), 0

    def saved(self, df: DataFrame) -> DataFrame:
        """Like the function `saved`, until `finish`."""
        return self._saved(df, {})

    def saved_in_small_batches(self, df: DataFrame) -> DataFrame:
        """Like `saved`, for large rows: Python functions of batches are given a few at a time."""
        return self._saved(df, SMALL_BATCHES)

    def _saved(self, df: DataFrame, settings: dict[str, str]) -> DataFrame:
        self.tables += 1
        path = f"{self.path}/{self.tables}"
        _write(df, path, SCRATCH_CODEC | settings)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, result: DataFrame) -> DataFrame:
        """Saves the result, then deletes the tables it was made from."""
        kept = saved(result, "result")
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return kept


def text_bytes(docs: DataFrame, text: str) -> int:
    """The bytes of all texts together."""
    return docs.agg(F.sum(F.octet_length(text))).head()[0] or 0


def _literal(value: Any, kind: DataType) -> Column:
    """A value of a column as a constant; `F.lit` takes no structs."""
    if isinstance(kind, StructType) and value is not None:
        return F.struct(*(_literal(value[f.name], f.dataType).alias(f.name) for f in kind))
    return F.lit(value).cast(kind)


def range_block(docs: DataFrame, key: str, n: int) -> Column:
    """The number of the block that a row's key falls into: `n` or fewer ranges of similar row counts.

    Rows with equal keys share a block, and a lower block has lower keys; null keys come first.
    """
    keys = docs.select(F.col(key).alias("key")).where("key is not null")
    firsts = keys.repartitionByRange(n, "key").groupBy(F.spark_partition_id()).agg(F.min("key").alias("key")).orderBy("key").collect()
    if len(firsts) < 2:
        return F.lit(0)
    bounds = F.array(*(_literal(r["key"], keys.schema["key"].dataType) for r in firsts[1:]))
    return F.when(F.col(key).isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col(key))))


def pack(codes: np.ndarray) -> bytes:
    """Ascending distinct codes as differences, byte by byte: their leading zero bytes lie together and compress."""
    return np.diff(codes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)


def then_release(use: Callable[..., pa.Table], *group: Any) -> pa.Table:
    """Runs `use` on a group's rows, then gives the memory of its arrays back to the system.

    Workers outlive their tasks; what they keep would be missing in the stages that follow.
    """
    result = use(*group)
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)
    return result


def shared_codes(blocks: DataFrame, codes_of: Callable[[pa.Table], np.ndarray], n_codes: int, earlier: bool) -> DataFrame:
    """For each block (column `block`): `codes`, the packed ones that other blocks hold as well.

    `codes_of` gives a block's codes from its rows. With `earlier`, only lower blocks count as
    others. `n_codes` is the number of codes in all blocks, roughly. A block may get several rows.
    """
    n_groups = max(1, -(-8 * n_codes // GROUP_BYTES))

    def send(table: pa.Table) -> pa.Table:
        codes = np.unique(codes_of(table))
        # Groups are ranges of codes, so each one is a slice of the sorted codes.
        bounds = np.array([(g << 64) // n_groups for g in range(n_groups)], dtype=np.uint64)
        cut = np.append(np.searchsorted(codes, bounds), len(codes))
        groups = np.flatnonzero(np.diff(cut))
        return pa.table({
            "group": pa.array(groups, pa.int32()),
            "block": pa.array([table["block"][0].as_py()] * len(groups), pa.int32()),
            "codes": pa.array([pack(codes[cut[g] : cut[g + 1]]) for g in groups], pa.binary()),
        })

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["block"].to_numpy(), kind="stable")
        parts = [unpack(table["codes"][int(k)].as_py()) for k in order]
        codes = np.concatenate(parts)
        part = np.repeat(np.arange(len(parts), dtype=np.int32), [len(x) for x in parts])
        by_code = np.argsort(codes, kind="stable")
        codes, part = codes[by_code], part[by_code]
        again = np.zeros(len(codes), dtype=bool)
        again[1:] = codes[1:] == codes[:-1]
        if not earlier:
            again[:-1] |= again[1:]
        codes, part = codes[again], part[again]
        by_part = np.argsort(part, kind="stable")
        cut = np.searchsorted(part[by_part], np.arange(len(parts) + 1))
        told = np.flatnonzero(np.diff(cut))
        return pa.table({
            "block": table["block"].take(pa.array(order[told])).cast(pa.int32()),
            "codes": pa.array([pack(codes[by_part[cut[k] : cut[k + 1]]]) for k in told], pa.binary()),
        })

    sent = blocks.groupBy("block").applyInArrow(lambda table: then_release(send, table), "group int, block int, codes binary")
    return sent.groupBy("group").applyInArrow(lambda table: then_release(compare, table), "block int, codes binary")


def with_shared_codes(blocks: DataFrame, shared: DataFrame, use: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Hands each block's rows, and the sorted codes that it shares with others, to `use`."""

    def both(rows: pa.Table, codes: pa.Table) -> pa.Table:
        parts = [unpack(x.as_py()) for x in codes["codes"]]
        return use(rows, np.sort(np.concatenate([*parts, np.zeros(0, np.uint64)])))

    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(lambda rows, codes: then_release(both, rows, codes), schema)


#: What `link_in_parts` needs of a function's result.
LINKS = "node long, links long, root long"


def link_in_parts(rows: DataFrame, family: str, link: Callable[[pa.Table, np.ndarray | None], pa.Table], scratch: Scratch) -> DataFrame:
    """Links within families of rows (columns `family`, `parts` and `part`, a row's one of that many).

    `link` gives the links (`LINKS`) among the rows of a part or, with the side that each row is on,
    between two parts. Each row is shuffled once, however many parts its family has: a part of a larger
    family is also saved as one row, and pairs of parts are read from these files. A pair's rows reach
    its task in small batches, so that only the task itself holds the pair as a whole.
    """
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    held = f"array<struct<{','.join(f'{name}:{kind}' for name, kind in kinds.items())}>>"

    def within(table: pa.Table) -> pa.Table:
        found = link(table, None)
        whole = pa.StructArray.from_arrays([table[name].combine_chunks() for name in kinds], list(kinds))
        n = int(table["parts"][0].as_py() > 1)
        return pa.table({
            **{name: pa.concat_arrays([*found[name].chunks, pa.nulls(n, pa.int64())]) for name in ("node", "links", "root")},
            "family": pa.concat_arrays([pa.nulls(len(found), table[family].type), table[family].combine_chunks()[:n]]),
            "part": pa.concat_arrays([pa.nulls(len(found), pa.int32()), table["part"].combine_chunks()[:n]]),
            "held": pa.concat_arrays([pa.nulls(len(found), pa.list_(whole.type)), pa.ListArray.from_arrays(pa.array([0, len(whole)], pa.int32()), whole)[:n]]),
        })

    def across(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair: list[pa.RecordBatch] = []
        missing = 0
        for batch in batches:
            while len(batch):
                missing = missing or batch["n_rows"][0].as_py()
                pair.append(batch[:missing])
                batch = batch[len(pair[-1]) :]
                missing -= len(pair[-1])
                if not missing:
                    table = pa.Table.from_batches(pair)
                    pair = []
                    side = (table["place"].to_numpy() >= table["n_low"].to_numpy()).astype(np.int64)
                    yield from then_release(link, table.select(list(kinds)), side).to_batches()

    first = scratch.saved(rows.groupBy(family, "part").applyInArrow(lambda table: then_release(within, table), f"{LINKS}, family {kinds[family]}, part int, held {held}"))
    low, high = (first.where("held is not null").select("family", F.col("part").alias(f"{end}_part"), F.col("held").alias(end)) for end in ("low", "high"))
    pairs = low.join(high.hint("shuffle_replicate_nl"), "family").where("low_part < high_part").select("low", "high")
    each = pairs.select(F.size("low").alias("n_low"), (F.size("low") + F.size("high")).alias("n_rows"), F.posexplode(F.concat("low", "high")).alias("place", "row"))
    found = first.where("node is not null").select("node", "links", "root")
    return found.unionAll(scratch.saved_in_small_batches(each.select("n_low", "n_rows", "place", "row.*").mapInArrow(across, LINKS)))
