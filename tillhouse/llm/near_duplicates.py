"""Near-duplicate documents by a similarity join over chosen minwise tokens.

A document's set holds its distinct five-word shingles; two documents are linked
if their sets have a Jaccard similarity of 0.75 or more.

1. Equal sets become one class, so exact copies cost nothing further.
2. Independent trees branch the classes by their minwise tokens: similar sets
   choose equal tokens. A pair at the threshold misses all twelve trees once in
   seven hundred thousand times. Nodes too large to compare branch again, unless
   branching does not shrink them, as with families of near copies.
3. Within each node all pairs are compared by sketches of 128 minima, with a
   margin of over three standard deviations, and yield a forest of likely links.
4. What likely links connect is confirmed on the full sets. A pair is left out
   only if confirmed links already connect it.

Large nodes and families are first compared part by part, with a few members that
meet every part. Nearly all near copies of one text are connected then. Only the
members outside of that core meet all others, in tiles that are tasks of their
own, so the work grows with the size of a family and not with its square.

Upper-case A to Z count as lower case. A document with fewer than five
words has one shingle, one without words none, and it links with nothing.
Documents without doc_id stay by themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.components import smallest_reachable
from tillhouse.llm.cover_tree import Forest
from tillhouse.llm.storage import cut
from tillhouse.llm.words import LOWER, SPACE_SEPARATED, mix, sequence_hashes, split_words, text_slices

SHINGLE = 5
PERCENT = 75
TREES = 12
MINIMA = 128
#: Sketches of a pair at 0.75 agree in fewer places than this once in two thousand times.
LIKELY = 0.62
NODE = 256
BRANCHES = 2
DEPTH = 4
TILE = 1024
#: About so many members of a large group meet all of its parts.
PIVOTS = 16
DESCRIBED = "doc_id bigint, n_shingles bigint, print binary, tokens array<bigint>, sketch binary"
FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * np.uint64(7919)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each document, slice by slice."""
    for first, data, offsets in text_slices(texts):
        words = split_words(data, offsets, SPACE_SEPARATED, LOWER)
        n_words = np.diff(words.first)
        start = np.flatnonzero(np.arange(len(words.doc)) - words.first[words.doc] <= np.maximum(n_words[words.doc] - SHINGLE, 0))
        shingles = sequence_hashes(words.hash, start, np.minimum(start + SHINGLE, words.first[words.doc[start] + 1]))
        bounds = np.searchsorted(start, words.first)
        sets = []
        for a, b in zip(bounds, bounds[1:]):
            own = np.sort(shingles[a:b])
            sets.append(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own)
        yield first, sets


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each nonempty set the minima of its elements under 128 orders."""
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * factor, starts) for factor in FACTORS], 1)


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column("text")):
            full = [i for i, own in enumerate(sets) if len(own)]
            low = minima([sets[i] for i in full]) if full else np.zeros((0, MINIMA), np.uint64)
            tokens, sketches, prints = [None] * len(sets), [None] * len(sets), [None] * len(sets)
            names = mix(low[:, :TREES] * np.uint64(31) + np.arange(TREES, dtype=np.uint64)).view(np.int64).tolist()
            for i, name, sketch in zip(full, names, low.astype(np.uint16)):
                tokens[i], sketches[i] = name, sketch.tobytes()
                prints[i] = mix(sets[i]).sum().tobytes() + mix(sets[i] ^ FACTORS[0]).sum().tobytes()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, len(sets)),
                pa.array([len(own) for own in sets], pa.int64()),
                pa.array(prints, pa.binary()),
                pa.array(tokens, pa.list_(pa.int64())),
                pa.array(sketches, pa.binary()),
            ], ["doc_id", "n_shingles", "print", "tokens", "sketch"])


def grown_nodes(members: DataFrame) -> DataFrame:
    """(node, id, sketch, size) of all nodes to compare, after branching those that are too large."""
    nodes = shared_nodes(members.select("id", F.explode("tokens").alias("node")))
    nodes = nodes.join(members.select("id", "sketch"), "id")  # most tokens are unique, so few sketches move
    done = None
    for depth in range(DEPTH):
        nodes = cut(nodes)
        large = nodes.where(F.col("size") > NODE)
        if depth == DEPTH - 1 or large.isEmpty():
            return nodes if done is None else done.unionByName(nodes)
        first = large.groupBy("node", token(F.lit(0)).alias("token")).agg((F.count("*") / F.first("size")).alias("share"))
        families = first.groupBy("node").agg((F.max("share") > 0.5).alias("family"))
        small = nodes.where(F.col("size") <= NODE).unionByName(large.join(families.where("family"), "node", "left_semi"))
        done = small if done is None else done.unionByName(small)
        scattered = large.join(families.where("not family"), "node", "left_semi")
        children = scattered.withColumn("branch", F.explode(F.sequence(F.lit(1), F.lit(BRANCHES))))
        nodes = shared_nodes(children.select("id", "sketch", F.xxhash64("node", "branch", token(F.col("branch"))).alias("node")))


def shared_nodes(nodes: DataFrame) -> DataFrame:
    """Rows with the size of their node, without those that are alone in it."""
    return nodes.join(nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node")


def token(branch):
    """The minwise token that a node chooses for one of its branches."""
    place = F.pmod(F.xxhash64("node", branch), F.lit(MINIMA)).cast("int")
    return F.substring("sketch", 2 * place + 1, F.lit(2))


def own_parts(rows: DataFrame, group: str, n_buckets: int) -> DataFrame:
    """Rows with ``tile``: small groups share tiles, large ones get a tile for each part, which all pivots join."""
    parts = F.ceil(F.col("size") / TILE).cast("int")
    pivot = F.pmod(F.xxhash64("id", F.lit("pivot")), "size") < PIVOTS
    own = F.when(pivot, F.sequence(F.lit(0), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), parts).cast("int")))
    bucket = F.array(F.concat_ws("/", F.pmod(F.xxhash64(group), F.lit(n_buckets))))
    tiles = F.when(F.col("size") <= TILE, bucket).otherwise(F.transform(own, lambda part: F.concat_ws("/", group, part)))
    return rows.select("*", F.explode(tiles).alias("tile"), F.lit(False).alias("core"))


def with_core(rows: DataFrame, group: str, components: DataFrame) -> DataFrame:
    """Rows with ``core``, true for the largest connected part of their group, and ``core_size``."""
    rows = rows.join(components, "id", "left")
    sizes = rows.where("component is not null").groupBy(group, "component").agg(F.count("*").alias("core_size"))
    largest = sizes.groupBy(group).agg(F.max_by("component", F.struct("core_size", "component")).alias("largest"), F.max("core_size").alias("core_size"))
    rows = rows.join(largest, group, "left").withColumn("core", F.coalesce(F.col("component") == F.col("largest"), F.lit(False)))
    return rows.withColumn("core_size", F.coalesce("core_size", F.lit(0))).drop("component", "largest")


def outside_parts(rows: DataFrame, group: str) -> DataFrame:
    """Rows with a ``tile`` for each pair of parts of which one at least is outside of the core."""
    hashed = F.xxhash64("id")
    outside, inside = (F.ceil(size / TILE).cast("int") for size in (F.col("size") - F.col("core_size"), F.col("core_size")))
    rows = rows.where("size > core_size").withColumn("outside", outside).withColumn("inside", inside)
    rows = rows.withColumn("part", F.pmod(hashed, F.when(F.col("core"), F.col("inside")).otherwise(F.col("outside"))).cast("int"))
    each_outside = F.sequence(F.lit(0), F.col("outside") - 1)
    each_inside = F.when(F.col("inside") > 0, F.sequence(F.lit(0), F.col("inside") - 1)).otherwise(F.array().cast("array<int>"))
    with_core_part = lambda own, core: F.concat_ws("/", group, own, F.lit("core"), core)
    tiles = F.when(F.col("core"), F.transform(each_outside, lambda own: with_core_part(own, F.col("part")))).otherwise(F.concat(
        F.transform(each_outside, lambda other: F.concat_ws("/", group, F.least("part", other), F.greatest("part", other))),
        F.transform(each_inside, lambda core: with_core_part(F.col("part"), core)),
    ))
    return rows.withColumn("tile", F.explode(tiles)).drop("part", "outside", "inside", "core_size")


def connected(rows: DataFrame, group: str, links: Callable[[pa.Table], pa.Table], n_buckets: int, texts: DataFrame | None = None) -> DataFrame:
    """(id, component) of all rows that ``links`` connects with others of their group. ``texts`` join when all tiles are known."""
    with_texts = lambda tiles: tiles if texts is None else tiles.join(texts, "id")
    search = lambda tiles: with_texts(tiles).groupBy("tile").applyInArrow(links, "a bigint, b bigint")
    found = cut(search(own_parts(rows, group, n_buckets)))
    components = smallest_reachable(found)
    large = rows.where(F.col("size") > TILE)
    if large.isEmpty():
        return components
    more = search(outside_parts(with_core(large, group, components), group))
    return smallest_reachable(found.unionByName(more))


def likely_pairs(sketches: np.ndarray, outside: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs (i < j, i < outside) whose sketches agree often enough, with the share of agreeing places."""
    for low in range(0, outside, 32):
        own = sketches[low : min(low + 32, outside)]
        equal = np.count_nonzero(own[:, None] == sketches[None, low:], axis=2) / MINIMA
        i, j = np.nonzero(equal >= LIKELY)
        later = i < j
        yield i[later] + low, j[later] + low, equal[i[later], j[later]]


def groups_of(rows: pa.Table, group: str) -> Iterator[tuple[np.ndarray, int]]:
    """Row numbers of each group with more than one row, those outside of its core first, and how many these are."""
    values, core = rows[group].to_numpy(), rows["core"].to_numpy()
    order = np.lexsort((core, values))
    for own in np.split(order, np.flatnonzero(np.diff(values[order])) + 1):
        if len(own) > 1:
            yield own, int(np.count_nonzero(~core[own]))


def stars(forest: Forest, ids: np.ndarray) -> pa.Table:
    """An edge from each connected id to the smallest one that it is connected with."""
    roots = np.array([forest.root(i) for i in range(len(ids))], np.int64)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, roots, ids)
    ends = np.unique(np.stack([ids, least[roots]], 1), axis=0)
    ends = ends[ends[:, 0] != ends[:, 1]]
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def likely_links(rows: pa.Table) -> pa.Table:
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint16).reshape(-1, MINIMA)
    forest = Forest(len(rows))
    for own, outside in groups_of(rows, "node"):
        for i, j, _ in likely_pairs(sketches[own], outside):
            for a, b in zip(own[i].tolist(), own[j].tolist()):
                forest.join(a, b)
    return stars(forest, rows["id"].to_numpy())


def confirmed_links(rows: pa.Table) -> pa.Table:
    """What links that hold on the full sets connect."""
    sets = [own for _, part in shingle_sets(rows["text"].combine_chunks()) for own in part]
    forest = Forest(len(rows))
    for own, outside in groups_of(rows, "family"):
        for i, j, equal in likely_pairs(minima([sets[k] for k in own]).astype(np.uint16), outside):
            for k in np.argsort(-equal, kind="stable").tolist():
                a, b = int(own[i[k]]), int(own[j[k]])
                if forest.root(a) != forest.root(b):
                    both = np.sort(np.concatenate([sets[a], sets[b]]))
                    shared = np.count_nonzero(both[1:] == both[:-1])
                    if 100 * shared >= PERCENT * (len(both) - shared):
                        forest.join(a, b)
    return stars(forest, rows["id"].to_numpy())


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach, of every document."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = cut(docs.mapInArrow(describe, DESCRIBED))
    classes = described.where("n_shingles > 0").groupBy("print").agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens"), F.first("sketch").alias("sketch")).where("id is not null")
    nodes = grown_nodes(classes)
    n_buckets = max(1, math.ceil(nodes.count() / 20_000))
    families = connected(nodes, "node", likely_links, n_buckets).withColumnRenamed("component", "family")
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    members = cut(families.join(sizes, "family"))
    texts = docs.dropDuplicates(["doc_id"]) if has_repeated_ids(described) else docs
    texts = texts.withColumnRenamed("doc_id", "id")
    n_buckets = max(1, math.ceil(members.count() / 500))
    groups = connected(members, "family", confirmed_links, n_buckets, texts)
    of_class = classes.select("print", "id").join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component"))
    return described.join(of_class, "print", "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def has_repeated_ids(described: DataFrame) -> bool:
    return not described.groupBy("doc_id").count().where("count > 1").isEmpty()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those whose group holds a smaller doc_id."""
    later = link_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents; the smallest doc_id of a group is kept."""
    linked = link_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return linked.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
