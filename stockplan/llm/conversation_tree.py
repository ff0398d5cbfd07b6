"""The prefix tree of a table of conversations: which openings are shared, by how many, and what they cost.

Every distinct sequence of first turns is a node. Conversations are dealt to shards in the order of
their turns, so a shard holds whole branches and shares only the nodes on its first and last path with
its neighbours. Each shard packs its conversations into a double-array trie over dense turn ids and
walks it to sum up its nodes. The few shared nodes are then merged over all shards.

A shard's sums count a shared node once per shard. What neighbouring shards have in common is the
longest common start of the one's last and the other's first path, so one correction for each node of
that start makes the merged sums exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockplan.llm.double_array import DoubleArray
from stockplan.llm.texts import ARROW_TYPES, stored

# Turns in a shard; more would only take more memory.
SHARD_TURNS = 200_000
# Ids of conversations with equal turns are joined to texts by ranges of 2^10 ids.
ID_RANGE_BITS = 10

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = {"conv_id": "bigint", "depth": "bigint", "parent_conv_id": "bigint", **dict.fromkeys(SUMS, "bigint"),
         "ends_sha256": "string", "part": "int", "shard": "int", "key": "binary", "parent_key": "binary",
         "on_first": "boolean", "on_last": "boolean", "n_chars": "bigint", "chars_so_far": "bigint"}
_NOBODY = hashlib.sha256(b"").hexdigest()


def _turn_key(role: Column, text: Column) -> Column:
    """A turn as 20 bytes: the length of its text, and 16 bytes of a hash of role and text."""
    whole = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
    return F.unhex(F.concat(F.lpad(F.hex(F.length(text)), 8, "0"), F.substring(F.sha2(whole, 256), 1, 32)))


def _n_chars(key: bytes) -> int:
    return int.from_bytes(key[:4], "big")


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Distinct sequences of turns with the conversations that have them, by ranges of ids.

    Columns: ``path`` (turn keys), ``id_range``, ``ids`` (ascending, comma-joined), ``first_id``, ``n``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct("turn", _turn_key(role, text).alias("key")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("at"))
    paths = (rows.where("conv_id is not null").groupBy("conv_id")
             .agg(F.transform(ordered, lambda t: t["key"]).alias("path")))
    ids = F.sort_array(F.collect_list("conv_id"))
    return (paths.groupBy("path", F.shiftright("conv_id", ID_RANGE_BITS).alias("id_range"))
            .agg(F.array_join(ids.cast("array<string>"), ",").alias("ids"), F.min("conv_id").alias("first_id"),
                 F.count("*").alias("n")))


class _Members:
    """The conversations with the same turns, whose ids arrive in ascending order."""

    def __init__(self, path: list[bytes], first_id: int):
        self.path, self.first_id, self.n, self.digest = path, first_id, 0, hashlib.sha256()

    def add(self, ids: str, n: int) -> None:
        self.digest.update(("," + ids if self.n else ids).encode())
        self.n += n


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[_Members]:
    found = None
    for batch in batches:
        for path, ids, first_id, n in zip(*(batch.column(c).to_pylist() for c in ("path", "ids", "first_id", "n"))):
            if found is None or path != found.path:
                if found:
                    yield found
                found = _Members(path, first_id)
            found.add(ids, n)
    if found:
        yield found


def _chain(path: list[bytes]) -> list[bytes]:
    """A key for each node along a path, the root first; equal starts have equal keys."""
    return list(accumulate(path, lambda key, turn: hashlib.sha256(key + turn).digest(), initial=b""))


def shard_nodes(members: list[_Members]) -> list[dict]:
    """The nodes of one shard with their sums over this shard; nodes of the first and last path have keys."""
    codes = {key: code for code, key in enumerate(sorted({key for m in members for key in m.path}))}
    sequences = [[codes[key] for key in m.path] for m in members]
    trie, nodes = DoubleArray(sequences), {}
    for m, sequence in zip(members, sequences):
        above = None
        for depth, slot in enumerate(trie.walk(sequence)):
            node = nodes.get(slot)
            if node is None:
                n_chars = _n_chars(m.path[depth - 1]) if depth else 0
                node = nodes[slot] = {
                    "conv_id": m.first_id, "depth": depth, "n_convs": 0, "n_children": 0, "n_leaves": 0,
                    "saved_tokens": 0, "ends_sha256": None, "n_chars": n_chars, "above": above,
                    "chars_so_far": n_chars + (above["chars_so_far"] if above else 0)}
                if above:
                    above["n_children"] += 1
            node["conv_id"] = min(node["conv_id"], m.first_id)
            node["n_convs"] += m.n
            above = node
        above["ends_sha256"] = m.digest.hexdigest()
    for side, m, sequence in (("on_first", members[0], sequences[0]), ("on_last", members[-1], sequences[-1])):
        for slot, key in zip(trie.walk(sequence), _chain(m.path)):
            nodes[slot] |= {"key": key, side: True}
    for node in reversed(nodes.values()):  # children come after their parents
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["n_chars"]
        above = node["above"]
        if above:
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            node |= {"parent_key": above.get("key"), "parent_conv_id": above["conv_id"]}
    return list(nodes.values())


def _all_nodes(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of all shards of a partition; a shard ends with the conversation that fills it."""
    part, shard = TaskContext.get().partitionId(), 0

    def batch(members):
        nodes = shard_nodes(members)
        columns = {name: [node.get(name) for node in nodes] for name in _NODE}
        columns |= {"part": [part] * len(nodes), "shard": [shard] * len(nodes)}
        return pa.RecordBatch.from_arrays([pa.array(columns[c], ARROW_TYPES[t]) for c, t in _NODE.items()],
                                          names=list(_NODE))

    members, turns = [], 0
    for found in _members(batches):
        members.append(found)
        turns += len(found.path) + 1
        if turns >= shard_turns:
            yield batch(members)
            members, turns, shard = [], 0, shard + 1
    if members:
        yield batch(members)


def _corrections(shared: DataFrame) -> DataFrame:
    """What the sums of neighbouring shards count twice, for each node that both have.

    Only one row per shard, with its first and last path, is put in order here.
    """
    step = F.struct("depth", "key", "n_chars", "chars_so_far")
    paths = shared.groupBy("part", "shard").agg(
        F.sort_array(F.collect_list(F.when(F.col("on_first"), step))).alias("first"),
        F.sort_array(F.collect_list(F.when(F.col("on_last"), step))).alias("last"))
    before = F.lag("last").over(Window.orderBy("part", "shard"))
    pairs = paths.select("first", before.alias("before")).where("before is not null")
    same = F.size(F.filter(F.arrays_zip("first", "before"), lambda p: p["first"]["key"] == p["before"]["key"]))
    common = pairs.select("first", F.size("before").alias("n_before"), same.alias("n_common"))
    nodes = common.select("n_common", "n_before", F.element_at("first", F.col("n_common")).alias("deepest"),
                          F.explode(F.slice("first", 1, F.col("n_common"))).alias("node"))
    inner = F.col("node.depth") < F.col("deepest.depth")
    return nodes.select(
        F.col("node.key").alias("key"), F.lit(0).alias("n_convs"), (-inner.cast("int")).alias("n_children"),
        # The path before ends where the next one goes on, so it ends in no leaf.
        (-(F.col("n_before") == F.col("n_common")).cast("int")).alias("n_leaves"),
        (F.col("deepest.chars_so_far") - F.col("node.chars_so_far") + F.col("node.n_chars")).alias("saved_tokens"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further ones (``conv_id``) that have no turns; they end at the root.

    * ``conv_id``: the smallest conversation that starts with the node's turns; ``depth``: how many turns;
      ``parent_conv_id``: the same for the node above (root: null);
    * ``n_convs``: conversations through the node; ``n_children``; ``n_leaves``: childless nodes at or below it;
    * ``saved_tokens``: characters that need no second reading if shared openings are read once, at or below it;
    * ``ends_sha256``: digest of the ids, ascending and comma-joined, of conversations that end at the node.

    Turns are ordered by ``turn``, null first; among equal numbers by length and hash of the text. A null
    role or text counts as empty. Repeated rows are turns like any other. Rows without ``conv_id`` are left
    out, an empty table has no nodes, and other columns are not read. One conversation is handled whole, at
    20 bytes a turn.
    """
    paths = stored(turn_paths(turns, conversations), "conversation-paths")
    ordered = paths.repartitionByRange("path").sortWithinPartitions("path", "id_range")
    schema = ", ".join(f"{name} {kind}" for name, kind in _NODE.items())
    nodes = stored(ordered.select("path", "ids", "first_id", "n").mapInArrow(
        lambda batches: _all_nodes(batches, shard_turns), schema), "conversation-nodes")

    shared = nodes.where("key is not null")
    facts = [F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
             F.max("ends_sha256").alias("ends_sha256")]
    merged = (shared.unionByName(_corrections(shared), allowMissingColumns=True).groupBy("key")
              .agg(*facts, *[F.sum(c).alias(c) for c in SUMS]))
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_id"))
    own = nodes.where("key is null").select(*[c for c in _NODE if c in merged.columns or c == "parent_conv_id"])
    found = own.unionByName(merged, allowMissingColumns=True).join(above, "parent_key", "left")
    return found.select("conv_id", "depth", F.coalesce("parent_id", "parent_conv_id").alias("parent_conv_id"), *SUMS,
                        F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"))
