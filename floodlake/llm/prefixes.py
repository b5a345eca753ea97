"""Prefix trie of conversations: which openings are shared, by how many, and what that saves.

A turn is known by a digest of its role and text, a conversation by its list of digests.
Equal conversations become one row.  These rows are sorted and cut into shards, so that a
shard holds a range of the trie and shares with others only the openings at its two ends.

Each shard numbers its own digests in order and builds a ternary search tree, the middle
conversation first, which keeps it balanced.  One walk from the last node made to the
first then adds up each subtree.  All sums are such that the parts of a node which several
shards hold can just be added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from floodlake.session import cut_lineage, prepare

WORD = r"[^\x20\x09-\x0D]+"
SHARD_TURNS = 1 << 17
ID_BLOCK = 4096
DIGEST = 16
NO_IDS = hashlib.sha256(b"").hexdigest()

NODES = (
    "opening binary, parent binary, shared boolean, parent_shared boolean, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn_lists(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, its turns in order as digest and number of words."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    # The role's length keeps apart turns whose role and text only join to the same characters.
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).substr(1, DIGEST)
    words = F.regexp_count(text, F.lit(WORD))
    each = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), words.alias("words")).alias("t"))
    ids = conversations.select("conv_id", F.lit(None).cast(each.schema["t"].dataType).alias("t"))
    # Nulls are left out of the list, so an id alone makes an empty one.
    lists = each.unionByName(ids).where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    sorted_turns = lists.agg(F.array_sort(F.collect_list("t")).alias("ts"))
    return sorted_turns.select("conv_id", F.transform("ts", lambda t: F.struct(t["digest"].alias("digest"), t["words"].alias("words"))).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: members ``n``, the smallest id ``least``, and ``ends``, the SHA-256 of all ids.

    Ids are joined in blocks, and one task reads the blocks of a path in order, so even a
    path of very many conversations needs little memory.
    """
    key = F.sha2(F.aggregate("path", F.lit(b""), lambda text, t: F.concat(text, t["digest"])), 256)
    ids = F.array_sort(F.collect_list("conv_id"))
    blocks = (
        paths.groupBy(key.alias("key"), F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
        .agg(ids.alias("ids"), F.first("path").alias("path"))
        .select("key", "block", F.size("ids").alias("n"), F.get("ids", F.lit(0)).alias("least"), F.array_join("ids", ",").alias("ids"), "path")
    )

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        for batch in batches:
            done = []
            for row in range(batch.num_rows):
                new, n, least, ids = (batch.column(c)[row].as_py() for c in (0, 2, 3, 4))
                if new != key:
                    if key is not None:
                        done.append((total, smallest, running.hexdigest(), path))
                    key, total, smallest, running, path = new, 0, least, hashlib.sha256(), batch.column(5).slice(row, 1)
                else:
                    running.update(b",")
                running.update(ids.encode())
                total += n
            if done:
                yield packed(done)
        if key is not None:
            yield packed([(total, smallest, running.hexdigest(), path)])

    def packed(done: list[tuple[int, int, str, pa.Array]]) -> pa.RecordBatch:
        n, least, ends, paths = zip(*done, strict=True)
        columns = [pa.array(n, pa.int64()), pa.array(least, pa.int64()), pa.array(ends), pa.concat_arrays(paths)]
        return pa.RecordBatch.from_arrays(columns, ["n", "least", "ends", "path"])

    sorted_blocks = blocks.repartition("key").sortWithinPartitions("key", "block")
    return sorted_blocks.mapInArrow(digest, "n long, least long, ends string, path array<struct<digest: binary, words: int>>")


class TernaryTree:
    """A ternary search tree over lists of numbers; node 0 is the empty list."""

    def __init__(self) -> None:
        self.key, self.up, self.first = [-1], [-1], [0]
        self.less, self.more = [0], [0]

    def insert(self, numbers: list[int]) -> int:
        """The node of a list, made if new, as are those of its beginnings."""
        key, less, more, first = self.key, self.less, self.more, self.first
        at = 0
        for number in numbers:
            node, link, owner = first[at], first, at
            while node and key[node] != number:
                link, owner = (less, node) if number < key[node] else (more, node)
                node = link[node]
            if not node:
                node = len(key)
                link[owner] = node
                key.append(number)
                self.up.append(at)
                for links in (less, more, first):
                    links.append(0)
            at = node
        return at


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on."""
    spans = [(0, n)]
    for low, high in spans:
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(low, middle), (middle + 1, high)]


def common_start(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard; those that another shard may hold too are marked as ``shared``.

    ``before`` and ``after`` say how many turns the shard's first and last paths have in
    common with the neighbouring shards.
    """
    turns = shard["path"].combine_chunks()
    digests = turns.values.field("digest").to_pylist()
    words = turns.values.field("words").to_pylist()
    bounds = turns.offsets.to_pylist()
    number = {d: i for i, d in enumerate(sorted(set(digests)))}
    paths = [[number[d] for d in digests[a:b]] for a, b in zip(bounds, bounds[1:], strict=False)]
    order = sorted(range(len(paths)), key=paths.__getitem__)
    before, after = shard["before"][0].as_py(), shard["after"][0].as_py()

    tree = TernaryTree()
    ends = {}
    for place in median_order(len(order)):
        ends[tree.insert(paths[order[place]])] = order[place]

    size = len(tree.key)
    word_count = dict(zip((number[d] for d in digests), words, strict=True))
    # The root and the openings at both ends.  Where the shard before has the same opening, that one counts it.
    shared, counted = [False] * size, [True] * size
    shared[0], counted[0] = True, before < 0
    for path, length in ((paths[order[0]], before), (paths[order[-1]], after)):
        for depth in range(1, length + 1):
            shared[tree.insert(path[:depth])] = True
    for depth in range(1, before + 1):
        counted[tree.insert(paths[order[0]][:depth])] = False

    members, least = [0] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, row in ends.items():
        members[node], least[node] = shard["n"][row].as_py(), shard["least"][row].as_py()
    depth = [0] * size
    for node in range(1, size):
        depth[node] = depth[tree.up[node]] + 1
    for node in range(size - 1, -1, -1):
        if not children[node] and not shared[node]:
            leaves[node] = 1
        saved[node] += (members[node] - counted[node]) * word_count.get(tree.key[node], 0)
        if node:
            up = tree.up[node]
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += counted[node]
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    # Only shared openings need a name that other shards know.
    by_number = sorted(number)
    name = {0: b""}
    for node in range(1, size):
        if shared[node]:
            name[node] = hashlib.sha256(name[tree.up[node]] + by_number[tree.key[node]]).digest()
    up = tree.up
    end_text = [shard["ends"][ends[node]].as_py() if node in ends else None for node in range(size)]
    return pa.table({
        "opening": pa.array([name.get(node) for node in range(size)], pa.binary()),
        "parent": pa.array([name.get(up[node]) if node else None for node in range(size)], pa.binary()),
        "shared": shared,
        "parent_shared": [node > 0 and shared[up[node]] for node in range(size)],
        "conv_id": pa.array(least, pa.int64()),
        "depth": pa.array(depth, pa.int64()),
        "parent_conv_id": pa.array([least[up[node]] if node else None for node in range(size)], pa.int64()),
        "n_convs": pa.array(members, pa.int64()),
        "n_children": pa.array([int(n) for n in children], pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array(end_text, pa.string()),
    })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``n_convs`` counts the
    members, ``n_children`` the openings one turn longer, ``n_leaves`` those below it (or
    itself) that nothing continues.  ``saved_tokens`` is what storing each turn of the
    subtree once saves, in words.  ``ends_sha256`` hashes the ids of the members that end here.

    Turns without a number come first; turns of one number go by role, then by digest, and
    repeated rows are repeated turns.  A null role or text is an empty one.  Rows without a
    ``conv_id`` belong to no conversation.  ``conversations`` may name ids that have no turns;
    such a conversation ends at the root.  Without conversations there are no rows.  Other
    columns are not read.  A task holds whole conversations, at 20 bytes per turn.
    """
    spark = prepare(turns.sparkSession)
    ids = turns if conversations is None else conversations
    rows = cut_lineage(distinct_paths(turn_lists(turns, ids.select("conv_id").distinct())), "paths")
    size = rows.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    digests = F.transform("path", lambda t: t["digest"])
    dealt = rows.withColumn("digests", digests).repartitionByRange(max(1, -(-size // shard_turns)), "digests")
    dealt = cut_lineage(dealt.withColumn("shard", F.spark_partition_id()), "shards")

    # Two paths for each shard: neighbours have as much in common as the paths on both sides of their border.
    ends = dealt.groupBy("shard").agg(F.min("digests").alias("first"), F.max("digests").alias("last")).orderBy("shard")
    borders, last = [], None
    for r in ends.toLocalIterator():
        if last is not None:
            borders[-1][2] = common_start(last, r["first"])
        borders.append([r["shard"], -1 if last is None else common_start(last, r["first"]), 0])
        last = r["last"]
    common = spark.createDataFrame(borders, "shard int, before int, after int")
    nodes = dealt.drop("digests").join(common, "shard").groupBy("shard").applyInArrow(shard_nodes, NODES)
    nodes = cut_lineage(nodes, "nodes")

    merged = nodes.where("shared").groupBy("opening").agg(
        F.first("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    merged = cut_lineage(merged, "openings")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    own = nodes.where("NOT shared")
    # A shared opening's smallest member may be in another shard than its child.
    inner = own.where("NOT parent_shared").select("conv_id", "depth", "parent_conv_id", *counts, "ends_sha256")
    outer = own.where("parent_shared").select("parent", "conv_id", "depth", *counts, "ends_sha256").unionByName(merged.drop("opening"))
    above = merged.select(F.col("opening").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    outer = outer.join(above, "parent", "left").select(inner.columns)
    return inner.unionByName(outer).fillna(NO_IDS, "ends_sha256")
