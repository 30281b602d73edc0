"""The prefixes that conversations share, as a tree, with the text that sharing them saves.

A conversation becomes its path: one short code per turn.  Paths are sorted over the cluster
and cut into shards.  Each shard is a tree of parentheses, in which subtrees are ranges and
their totals differences of running sums.  Only the prefixes that a shard shares with its
neighbours (the spines) exist in more than one; their parts are written such that they add
up, and are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import join_hot
from tidewater.llm.parentheses import Parentheses
from tidewater.session import shared_folder

#: bytes of a turn in a path: 12 of a hash of its role and text, and 4 with the text's length
TURN_BYTES = 16
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
_PART = f"{NODE}, node binary, parent binary, position long, ends string"


def conversation_paths(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                       text_col: str = "text") -> DataFrame:
    """Return (conv_id, path) for every conversation in a table of turns.

    Turns are ordered by number, NULL first; equal numbers by role, then in a fixed order by
    content.  A NULL role or text is empty.  Rows with a NULL conversation belong to none and
    are ignored.
    Only the codes are shuffled, never the texts; a path takes 16 bytes a turn.
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    content = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    code = F.concat(F.substring(content, 1, 24), F.lpad(F.hex(F.length(text)), 8, "0"))
    codes = turns.select(F.col(f"`{conv_col}`").alias("conv_id"), 
                         F.struct(F.col(f"`{turn_col}`").alias("turn"), role.alias("role"), code.alias("code")).alias("at"))
    grouped = codes.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns"))
    return grouped.select("conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"))


def _shared(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths share at the start; -1 if there is no other path."""
    if a is None or b is None:
        return -1
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * TURN_BYTES] == b[:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _node_names(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes along a path, from the root to ``depth``, equal in all shards."""
    digest, names = sha256(), []
    for d in range(depth + 1):
        if d:
            digest.update(path[(d - 1) * TURN_BYTES:d * TURN_BYTES])
        names.append(digest.digest()[:16])
    return names


def shard_nodes(paths: list[bytes], ids: np.ndarray, before: bytes | None, after: bytes | None, position: int = 0) -> pa.RecordBatch:
    """The nodes of one shard, whose paths are sorted and whose equal paths are sorted by id.

    ``before`` and ``after`` are the paths next to the shard.  Nodes that a neighbour has too are
    named, and hold just this shard's part of each sum.
    """
    first = np.array([i for i, p in enumerate(paths) if not i or p != paths[i - 1]])
    copies = np.diff(first, append=len(paths))
    own = [paths[i] for i in first]
    turns = np.array([len(p) // TURN_BYTES for p in own])
    codes = np.frombuffer(b"".join(own), dtype=np.uint64).reshape(-1, 2)
    offset = np.cumsum(turns) - turns
    path = np.repeat(np.arange(len(own)), turns)
    place = np.arange(len(path)) - offset[path]
    # a turn opens a node unless the path before has the same turns up to there
    other = np.where(path > 0, offset[path - 1] + place, 0)
    differs = (path == 0) | (place >= turns[path - 1]) | (codes[np.minimum(other, len(codes) - 1)] != codes).any(axis=1)
    same = turns.copy()
    np.minimum.at(same, path[differs], place[differs])
    made = place >= same[path]
    closes = np.concatenate(([0], turns[:-1] - same[1:], turns[-1:] + 1))
    opens = np.concatenate((turns - same, [0]))
    opens[0] += 1
    bits = np.repeat(np.tile([False, True], len(closes)), np.stack((closes, opens), axis=1).ravel())
    tree = Parentheses(bits)

    length = np.concatenate(([0], np.frombuffer(b"".join(own), dtype=">u4")[3::4][made])).astype(np.int64)
    last = np.cumsum(turns - same)  # the node in which each path ends
    ending = np.zeros(len(length), dtype=np.int64)
    ending[last] = copies
    members = np.concatenate(([0], np.cumsum(ending)))
    low, high = members[:-1], members[np.arange(len(length)) + tree.size]
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack((low, high), axis=1).ravel())[::2]
    n_convs = high - low

    head, tail = _shared(before, own[0]), _shared(own[-1], after)
    new = np.ones(len(length), dtype=np.int64)
    new[:head + 1] = 0
    leaf = np.append(~bits[tree.open_at[:-1] + 1], True) if len(length) > 1 else np.ones(1, dtype=bool)
    leaf[-1] &= tail < turns[-1]
    parent = tree.parents()
    names: list[bytes | None] = [None] * len(length)
    if head >= 0:
        names[:head + 1] = _node_names(own[0], head)
    if tail >= 0:
        at = np.zeros(turns[-1] + 1, dtype=np.int64)
        node = len(length) - 1
        for d in range(turns[-1], -1, -1):
            at[d], node = node, parent[node]
        for node, name in zip(at[:tail + 1], _node_names(own[-1], tail)):
            names[node] = name

    ends: list[str | None] = [""] * len(length)
    for node, a, b in zip(last, first, np.append(first[1:], len(paths))):
        ends[node] = ",".join(map(str, ids[a:b].tolist()))
    shared = np.array([n is not None for n in names])
    root = np.arange(len(length)) == 0
    return pa.RecordBatch.from_arrays([
        pa.array(smallest), pa.array(tree.depth), pa.array(smallest[parent], mask=root | shared[parent]), pa.array(n_convs),
        pa.array(np.bincount(parent[1:], new[1:], len(length)).astype(np.int64)), pa.array(tree.subtree_sum(leaf)),
        pa.array(tree.subtree_sum((n_convs - new) * length)),
        pa.array([None if n else sha256(e.encode()).hexdigest() for n, e in zip(names, ends)], pa.string()),
        pa.array(names, pa.binary()), pa.array([None if r else names[p] for r, p in zip(root, parent)], pa.binary()),
        pa.array(np.full(len(length), position)), pa.array([e if n else None for n, e in zip(names, ends)], pa.string())],
        [c.split()[0] for c in _PART.split(", ")])


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each named node, which come in the order of their shards."""
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    schema, node, digest, done = None, None, None, []

    def flush() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_pylist(done, schema)
        done.clear()
        return rows

    for batch in batches:
        schema = batch.schema
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                node, digest = part, None
                done.append(node)
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in sums:
                    node[name] += part[name]
            if part["ends"]:
                if digest is None:
                    digest = sha256(part["ends"].encode())
                else:
                    digest.update(b"," + part["ends"].encode())
            node["ends"], node["ends_sha256"] = None, (digest or sha256()).hexdigest()
        if len(done) > 5000:
            open_node = done.pop()
            yield flush()
            done.append(open_node)
    if done:
        yield flush()


def prefix_trie(paths: DataFrame) -> DataFrame:
    """Return one row per prefix that any conversation of ``paths`` (conv_id, path) starts with.

    A prefix is known by the smallest id among its conversations and its number of turns
    (``depth``; the root has none).  ``n_convs`` conversations start with it, and the digest in
    ``ends_sha256`` is of the ids of those that end there, ascending and comma-joined.
    ``n_children`` prefixes are one turn longer and ``n_leaves`` prefixes under it aren't continued.
    ``saved_tokens`` counts the characters saved when each turn under it, its own last one
    included, is kept once for all its conversations.

    Conversations without turns end at the root.  An empty table has no root and gives an empty
    result.  Equal conversations may be any share of all: they are spread over many shards.
    """
    shared_folder(paths.sparkSession)
    rows = paths.where("conv_id is not null").select(F.col("conv_id").cast("long"), "path") \
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id") \
        .withColumn("part", F.spark_partition_id()).checkpoint()
    # two paths per partition, whatever the number of conversations
    edges = sorted(tuple(r) for r in rows.groupBy("part").agg(F.min("path"), F.max("path")).collect())
    ends = {part: (edges[i - 1][2] if i else None, edges[i + 1][1] if i + 1 < len(edges) else None)
            for i, (part, *_) in enumerate(edges)}
    around = paths.sparkSession.sparkContext.broadcast(ends)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, before, number = None, None, 0
        for batch in (b for b in batches if b.num_rows):
            found = batch.column(1).to_pylist(), batch.column(0).to_numpy(), batch.column(2)[0].as_py()
            if waiting is None:
                before = around.value[found[2]][0]
            else:
                yield shard_nodes(*waiting[:2], before, found[0][0], (waiting[2] << 32) + number)
                before, number = waiting[0][-1], number + 1
            waiting = found
        if waiting is not None:
            yield shard_nodes(*waiting[:2], before, around.value[waiting[2]][1], (waiting[2] << 32) + number)

    parts = rows.mapInArrow(each, _PART).checkpoint()
    spines = parts.where("node is not null").repartition("node").sortWithinPartitions("node", "position") \
        .mapInArrow(_merge_parts, _PART).checkpoint()
    nodes = parts.where("node is null").unionByName(spines)
    check = F.xxhash64("parent")
    known = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("of_parent")).withColumn("_check", check)
    hung = join_hot(nodes.where("parent is not null"), known, "parent", check).withColumn("parent_conv_id", F.col("of_parent"))
    names = [c.split()[0] for c in NODE.split(", ")]
    return nodes.where("parent is null").select(names).unionByName(hung.select(names))
