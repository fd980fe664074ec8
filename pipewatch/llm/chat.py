r"""Formats conversations as one token stream in which shared beginnings stand once.

Conversations that start with the same turns form a prefix tree. Its nodes are emitted depth-first,
each with the position of its first token in the conversation and the stretches of the stream that
its tokens may attend to: those of its ancestors. A model trained on the stream sees, for every
conversation, just what it would see in a sequence of its own.

A turn reads `<turn ROLE>TEXT</turn>` and a line break. Markers inside a text get a backslash in
front, and backslashes right before a marker are doubled, so that texts can be read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pipewatch.llm.blocks import saved
from pipewatch.llm.sweeps import running

#: Roles whose texts a model learns to write.
LEARNED_ROLES = ("assistant",)

_MARKER = re.compile(r"(\\*)(</?turn[ >])")
_ESCAPED = re.compile(r"(\\+)(</?turn[ >])")


def escape(text: str) -> str:
    return _MARKER.sub(r"\1\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def frame(role: str) -> tuple[str, str]:
    """What stands before and after a turn's text."""
    return f"<turn {role}>", "</turn>\n"


def load_tokenizer(definition: str) -> Tokenizer:
    """From the text of a tokenizer.json file. Names of special tokens inside texts stay ordinary text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def conversation_paths(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: key, depth (from 1), path, role and text.

    `path` has a hash for the conversation's beginning up to each turn, so equal beginnings have
    equal paths. Turns are ordered by `turn`, nulls first, then by role and text; repeated rows are
    turns of their own. Null roles and texts are empty. Rows with a null key are one conversation.
    """
    rows = turns.select(F.col(key).alias("key"), F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("said"))
    whole = rows.groupBy("key").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, said in enumerate(batch.column(1)):
                path: list[bytes] = []
                out = []
                for depth, x in enumerate(said.as_py(), 1):
                    path.append(hashlib.blake2b("\0".join([x["role"], x["text"]]).encode(), digest_size=16, key=path[-1] if path else b"").digest())
                    out.append({"depth": depth, "path": path[:], "role": x["role"], "text": x["text"]})
                keys = batch.column(0).take(pa.array([row] * len(out)))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array([x[c] for x in out], t) for c, t in (("depth", pa.int32()), ("path", pa.list_(pa.binary())), ("role", pa.string()), ("text", pa.string())))], ["key", "depth", "path", "role", "text"])

    return whole.mapInArrow(walk, f"key {rows.schema['key'].dataType.simpleString()}, depth int, path array<binary>, role string, text string")


def format_tree(paths: DataFrame, tokenizer_json: str, learned: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One row per node of the prefix tree, for the turns of `conversation_paths`.

    node        the last hash of its path
    path        the hashes from the first turn to this one; the stream is in order of paths
    tokens      the turn's token ids
    learn_from, learn_to   the tokens under the loss mask: the text of a learned role
    start       place of the first token in the stream
    position    position id of the first token; the others count on
    attends     stretches (start, end) of the stream before this turn that its tokens attend to
    """
    # Equal turns are merged before the shuffle, so a beginning that many conversations share is no hot group.
    merged = paths.groupBy("path").agg(F.first(F.struct("role", "text")).alias("said"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            said = batch.column(1).to_pylist()
            parts = [[frame(x["role"])[0], escape(x["text"]), frame(x["role"])[1]] for x in said]
            ids = [x.ids for x in tokenizer.encode_batch([y for x in parts for y in x], add_special_tokens=False)]
            first = [len(x) for x in ids[::3]]
            last = [a + (len(x) if s["role"] in learned else 0) for a, x, s in zip(first, ids[1::3], said, strict=True)]
            tokens = [a + b + c for a, b, c in zip(ids[::3], ids[1::3], ids[2::3], strict=True)]
            text_to = [a + len(x) for a, x in zip(first, ids[1::3], strict=True)]
            columns = [pa.array(tokens, pa.list_(pa.int32())), pa.array([len(x) for x in tokens], pa.int64()), *(pa.array(x, pa.int32()) for x in (first, last, text_to))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["path", "tokens", "n", "learn_from", "learn_to", "text_to"])

    encoded = saved(merged.mapInArrow(encode, "path array<binary>, tokens array<int>, n long, learn_from int, learn_to int, text_to int"), "turn-tokens")
    placed = running(
        encoded.select("path", "n"), ["path"], inside=F.sum("n"), whole=F.sum("n"), carry=F.sum("_whole"), out="start",
        combine=F.coalesce("_carry", F.lit(0)) + F.coalesce("_inside", F.lit(0)), this_row=False,
    ).withColumn("node", F.element_at("path", -1))
    placed = saved(placed, "turn-places")
    above = placed.select("node", F.posexplode(F.slice("path", 1, F.size("path") - 1)).alias("depth", "ancestor"))
    ancestors = above.join(placed.select(F.col("node").alias("ancestor"), "start", "n"), "ancestor")
    stretches = ancestors.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("n")).alias("end")))).alias("each"), F.sum("n").alias("position"))
    result = placed.join(stretches, "node", "left").select("path", "node", "start", F.coalesce("position", F.lit(0)).alias("position"), _merged("each").alias("attends"))
    return encoded.drop("n").join(result, "path")


def _merged(stretches: str) -> Column:
    """Joins stretches that follow each other without a gap."""
    kind = "array<struct<start:bigint,end:bigint>>"

    def add(done: Column, x: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), x["end"].alias("end"))))
        return F.when((F.size(done) > 0) & (last["end"] == x["start"]), longer.cast(kind)).otherwise(F.concat(done, F.array(x)).cast(kind))

    return F.aggregate(F.coalesce(stretches, F.array().cast(kind)), F.array().cast(kind), add)


def read_back(paths: DataFrame, tree: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each conversation as the formatted tree tells it: key, formatted, turns (role, text) and learned texts.

    Only tokens, masks and the conversations' paths are used, not the texts they were made from.
    """
    turns = paths.select("key", "depth", F.element_at("path", -1).alias("node"))
    told = turns.join(tree.select("node", "tokens", "learn_from", "learn_to", "text_to"), "node")
    whole = told.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("depth", "tokens", "learn_from", "learn_to", "text_to"))).alias("told"))
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_json)
        for batch in batches:
            for row in range(len(batch)):
                said, learned, formatted = [], [], []
                for x in batch.column(1)[row].as_py():
                    tokens, a, b = x["tokens"], x["learn_from"], x["text_to"]
                    head, text, tail = tokenizer.decode_batch([tokens[:a], tokens[a:b], tokens[b:]], skip_special_tokens=False)
                    formatted += [head, text, tail]
                    said.append({"role": head[len("<turn ") : -1], "text": unescape(text)})
                    if x["learn_to"] > a:
                        learned.append(unescape(tokenizer.decode(tokens[a : x["learn_to"]], skip_special_tokens=False)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), pa.array(["".join(formatted)]), pa.array([said], turn_type), pa.array([learned], pa.list_(pa.string()))], ["key", "formatted", "turns", "learned"]
                )

    return whole.mapInArrow(decode, f"key {paths.schema['key'].dataType.simpleString()}, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")


def conversation_digests(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """Checks the format by reading it back: one row per conversation with counts and hashes of what stands in it.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for each turn), loss_chars
    and loss_sha256 (of all text under the loss mask), and formatted_chars.
    """
    paths = saved(conversation_paths(turns), "conversation-paths")
    told = read_back(paths, format_tree(paths, tokenizer_json), tokenizer_json)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return told.select(
        F.col("key").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
