"""What conversations have in common from their start: a prefix trie of turns.

A node stands for a sequence of turns that some conversation starts with. It
tells how many conversations do, how far they branch out below, and how much
text a model needn't read again if it keeps what it computed for the prefix.

1. Turns are named by the digest of role and text. Texts go no further: a
   conversation becomes a path of 20 bytes a turn.
2. Paths are sorted into range shards and equal ones become one. A path that many
   conversations take is sorted in many tasks; only the digest of its conv_ids is
   put together in one, from text that is ready.
3. Each shard numbers its turns and builds a ternary search tree, medians first.
   One pass from the last node to the first adds up what lies below each.
4. Shards share only the nodes on their borders. Each of these is counted in the
   first shard that has it, so their sums can simply be added.

Rows with equal conv_id and turn are all kept, ordered by their names. A null
turn comes first, null role or text count as empty, and rows without conv_id
belong to no conversation. Other columns are left out. One task holds the turns
of one conversation, 20 bytes each.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.storage import cut
from tillhouse.llm.turn_trie import TurnTrie, median_first

#: 16 bytes of a turn's digest, and 4 with the length of its text.
TURN = np.dtype([("name", "V16"), ("chars", ">u4")])
SHARD_BYTES = 1 << 20
#: Border nodes are two for each depth and shard. Beyond this many the planner chooses how to join them.
MOST_BROADCAST = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def paths_of(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id and path of every conversation, also of those without turns."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)), 256)
    name = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))
    named = turns.select("conv_id", F.struct("turn", name.alias("name")).alias("own"))
    named = named.unionByName(conversations.select("conv_id"), allowMissingColumns=True).where("conv_id is not null")
    in_order = F.sort_array(F.collect_list("own"))["name"]
    return named.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for neighbours with equal paths: the first conv_id, their number and all of them as text."""
    for batch in batches:
        rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
        groups = [(path, [conv for _, conv in own]) for path, own in itertools.groupby(rows, lambda row: row[0])]
        yield pa.RecordBatch.from_arrays([
            pa.array([path for path, _ in groups], pa.binary()),
            pa.array([own[0] for _, own in groups], pa.int64()),
            pa.array([len(own) for _, own in groups], pa.int64()),
            pa.array([",".join(map(str, own)) for _, own in groups], pa.string()),
        ], ["path", "conv_id", "n", "ends"])


def distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path of a sorted partition, its number the shard's. Memory is bounded however often a path occurs."""
    shard, names = TaskContext.get().partitionId(), ["shard", "path", "conv_id", "n", "ends_sha256"]
    types = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.string()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    current, first, count, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for path, conv, n, ends in zip(*(batch.column(name).to_pylist() for name in ("path", "conv_id", "n", "ends"))):
            if path == current:
                count += n
                digest.update(f",{ends}".encode())
                continue
            if current is not None:
                done.append((shard, current, first, count, digest.hexdigest()))
            current, first, count, digest = path, conv, n, hashlib.sha256(ends.encode())
        if done:
            yield table(done)
    if current is not None:
        yield table([(shard, current, first, count, digest.hexdigest())])


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """How many turns two paths have in common from the start; -1 without one of them."""
    if one is None or other is None:
        return -1
    a, b = (np.frombuffer(path, f"V{TURN.itemsize}") for path in (one, other))
    differ = np.flatnonzero(a[: len(b)] != b[: len(a)])
    return int(differ[0]) if len(differ) else min(len(a), len(b))


NODES = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, ends_sha256 string, " + ", ".join(f"{name} long" for name in COUNTS)


def shard_nodes(rows: pa.Table, border: pa.Table) -> pa.Table:
    """The nodes of a shard. ``node`` and ``parent`` name those that neighbouring shards have, too."""
    rows = rows.sort_by("path")
    paths = rows["path"].to_pylist()
    before, after = (border[name][0].as_py() for name in ("before", "after"))
    seen, going_on = shared_turns(before, paths[0]), shared_turns(paths[-1], after)

    turns = np.frombuffer(b"".join(paths), TURN)
    distinct, numbers = np.unique(turns.view(f"V{TURN.itemsize}"), return_inverse=True)
    chars = distinct.view(TURN)["chars"].tolist()
    bounds = np.cumsum([0, *(len(path) // TURN.itemsize for path in paths)])
    trie, ends = TurnTrie(), [0] * len(paths)
    for i in median_first(len(paths)):
        ends[i] = trie.insert(numbers[bounds[i] : bounds[i + 1]].tolist())

    count = len(trie)
    convs, children, leaves, saved = ([0] * count for _ in range(4))
    first, digests, own = [np.iinfo(np.int64).max] * count, [None] * count, [True] * count
    for node, conv, n, digest in zip(ends, *(rows[name].to_pylist() for name in ("conv_id", "n", "ends_sha256"))):
        convs[node], first[node], digests[node] = n, conv, digest

    names = [None] * count
    for path, end, shared, new in ((paths[0], ends[0], seen, False), (paths[-1], ends[-1], going_on, True)):
        line = [end]
        while line[-1]:
            line.append(trie.parent[line[-1]])
        digest = hashlib.sha256()
        for depth, node in zip(range(shared + 1), reversed(line)):
            digest.update(path[(depth - 1) * TURN.itemsize : depth * TURN.itemsize] if depth else b"")
            names[node], own[node] = digest.digest(), own[node] and new

    goes_on_below = ends[-1] if going_on * TURN.itemsize == len(paths[-1]) else -1
    for node in range(count - 1, -1, -1):
        if not trie.down[node] and node != goes_on_below:
            leaves[node] = 1
        saved[node] += (convs[node] - own[node]) * (chars[trie.turn[node]] if node else 0)
        if node:
            above = trie.parent[node]
            convs[above] += convs[node]
            children[above] += own[node]
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            first[above] = min(first[above], first[node])
    above = trie.parent
    return pa.table({
        "node": pa.array(names, pa.binary()),
        "parent": pa.array([names[p] if p >= 0 else None for p in above], pa.binary()),
        "conv_id": pa.array(first, pa.int64()),
        "depth": pa.array(trie.depth, pa.int64()),
        "parent_conv_id": pa.array([first[p] if p >= 0 and names[p] is None else None for p in above], pa.int64()),
        "ends_sha256": pa.array(digests, pa.string()),
        **{name: pa.array(values, pa.int64()) for name, values in zip(COUNTS, (convs, children, leaves, saved))},
    })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` lists conv_ids that count even without turns. A node is known
    by its smallest member's conv_id and its depth. Without conversations there is no node.
    """
    paths = cut(paths_of(turns, turns.select("conv_id") if conversations is None else conversations))
    size = paths.agg(F.sum(F.length("path") + F.lit(TURN.itemsize))).first()[0]
    n_shards = max(1, math.ceil((size or 0) / shard_bytes))
    in_order = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    pieces = in_order.mapInArrow(runs, "path binary, conv_id long, n long, ends string")
    pieces = pieces.repartitionByRange(n_shards, "path").sortWithinPartitions("path", "conv_id")
    # Written once: range bounds are sampled, so a second computation could deal the paths differently.
    shards = cut(pieces.mapInArrow(distinct_paths, "shard int, path binary, conv_id long, n long, ends_sha256 string"))

    by_shard = Window.orderBy("shard")  # one row per shard
    borders = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    borders = borders.select("shard", F.lag("last").over(by_shard).alias("before"), F.lead("first").over(by_shard).alias("after"))
    nodes = cut(shards.groupBy("shard").cogroup(borders.groupBy("shard")).applyInArrow(shard_nodes, NODES))

    sums = [F.sum(name).alias(name) for name in COUNTS]
    shared = nodes.where("node is not null").groupBy("node").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent_conv_id").alias("parent_conv_id"), F.max("ends_sha256").alias("ends_sha256"), *sums,
    )
    shared = cut(shared)
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    names = F.broadcast(names) if shared.count() <= MOST_BROADCAST else names
    everything = nodes.where("node is null").unionByName(shared)
    below_shared = everything.where("parent is not null").join(names, "parent").withColumn("parent_conv_id", F.col("found"))
    return everything.where("parent is null").unionByName(below_shared.drop("found")).select(
        "conv_id", "depth", "parent_conv_id", *COUNTS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )
