"""The prefix trie of conversations that are rebuilt from a shared head and their own turns.

Conversations often start from the same turns: a system prompt, a common first
question, a regenerated answer. The trie shows where they part and how many
characters a model need not read twice.

Rebuilt conversations are never written out. A sequence of turns has a
fingerprint, and the fingerprint of two joined sequences follows from theirs
alone, so a rebuilt prefix is the product of a head's fingerprint and that of
a conversation's own turns. For the same reason a conversation may be spread
over many tasks, however long it is. Equal fingerprints form a node, which
counts only if all its members refer to equal last turns; otherwise the
fingerprints are drawn anew.

A node is named by the smallest conversation that passes it. That conversation
then also names all deeper nodes on its own path, so the nodes fall into one
chain per conversation, and a subtree's totals are sums over the chains of the
conversations in it. No step walks the trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.shared import Shared
from emberline.session import cut_lineage, scratch_path
from emberline.sources.tables import read_table

PRIME = 2**127 - 1
# Depths that one window adds up; longer chains are summed block by block.
DEPTHS_AT_ONCE = 1024
PATHS = "conv_id long, depth int, node binary, parent binary, size long, digest binary"


class Run(NamedTuple):
    """The fingerprint of ``n`` successive turns."""

    n: int = 0
    product: int = 0

    def then(self, other: Run, base: int) -> Run:
        """The fingerprint of these turns followed by others; any grouping gives the same."""
        return Run(self.n + other.n, (self.product * pow(base, other.n, PRIME) + other.product) % PRIME)


def turn_run(digest: bytes) -> Run:
    return Run(1, int.from_bytes(digest[:16], "big") % PRIME)


class Begun(NamedTuple):
    """A conversation up to some turn: its turns so far and the fingerprint of those after its head."""

    conv_id: int | None = None
    turns: int = 0
    own: Run = Run()


def ordered_turns(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """Every turn as a digest and a size, in order, a conversation's turns in neighbouring partitions.

    Turns without a number come first; equal numbers go by role, then by text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.substring(role, 1, 32).alias("role"),
        F.substring(text, 1, 64).alias("opening"), F.length(text).cast("long").alias("size"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("digest"))
    order = ["conv_id", "turn", "role", "opening", "digest"]
    return cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", base.cast("long").alias("base"), head.cast("int").alias("head"), "size", "digest"))


def read_on(begun: Begun, conv_ids: list[int], heads: list[int], digests: list[bytes], key: int) -> Iterator[Begun]:
    """The state after each of the given turns, which continue those of ``begun``."""
    for conv_id, head, digest in zip(conv_ids, heads, digests, strict=True):
        if conv_id != begun.conv_id:
            begun = Begun(conv_id)
        own = begun.own.then(turn_run(digest), key) if begun.turns >= head else begun.own
        begun = Begun(conv_id, begun.turns + 1, own)
        yield begun


def states_between_partitions(ordered: DataFrame, key: int, most_head: int) -> dict[int, Begun]:
    """For each partition, the state in which the partition before it leaves its last conversation.

    Each partition reports its last conversation only: the number of turns, the
    fingerprint of all of them, and the few turns that a head might still cut off.
    """
    def last_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, head, first, run = None, 0, [], Run()
        for batch in batches:
            ids = batch.column("conv_id").to_pylist()
            if not ids:
                continue
            if ids[-1] != conv:
                conv, head, first, run = ids[-1], batch.column("head")[-1].as_py(), [], Run()
            for digest in batch.column("digest").slice(ids.index(conv)).to_pylist():
                first += [digest] if len(first) < most_head else []
                run = run.then(turn_run(digest), key)
        if conv is not None:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "conv_id": pa.array([conv], pa.int64()),
                "head": pa.array([head], pa.int32()), "n": pa.array([run.n], pa.int64()),
                "product": pa.array([run.product.to_bytes(16, "big")], pa.binary()),
                "first": pa.array([first], pa.list_(pa.binary()))})

    ends = ordered.select("conv_id", "head", "digest").mapInArrow(
        last_part, "part int, conv_id long, head int, n long, product binary, first array<binary>").collect()
    states, begun = {}, Begun()
    for end in sorted(ends, key=lambda r: r.part):
        states[end.part] = begun
        if end.conv_id != begun.conv_id:
            begun = Begun(end.conv_id)
        cut = min(end.n, max(0, end.head - begun.turns))
        lost = Run()
        for digest in end.first[:cut]:
            lost = lost.then(turn_run(digest), key)
        rest = end.n - cut
        product = (int.from_bytes(end.product, "big") - lost.product * pow(key, rest, PRIME)) % PRIME
        begun = Begun(end.conv_id, begun.turns + end.n, begun.own.then(Run(rest, product), key))
    return states


def numbered_turns(ordered: DataFrame, states: Shared, key: int) -> DataFrame:
    """Add each turn's place in its conversation and the fingerprint of the own turns up to it."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = states.value.get(TaskContext.get().partitionId(), Begun())
        for batch in batches:
            found = list(read_on(begun, *(batch.column(c).to_pylist() for c in ("conv_id", "head", "digest")), key))
            if found:
                begun = found[-1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([b.turns for b in found], pa.int64()),
                     pa.array([b.own.product.to_bytes(16, "big") for b in found], pa.binary())],
                    [*batch.schema.names, "place", "own"])

    return ordered.mapInArrow(number, "conv_id long, base long, head int, size long, digest binary, "
                                      "place long, own binary")


def rebuilt_paths(ordered: DataFrame, key: int, most_head: int) -> DataFrame:
    """One row for each prefix of each rebuilt conversation: its fingerprint and that of the prefix before."""
    states = Shared(ordered.sparkSession, states_between_partitions(ordered, key, most_head))
    heads = (numbered_turns(ordered.filter("conv_id = base"), states, key).filter(F.col("place") <= most_head)
             .groupBy("base").agg(F.sort_array(F.collect_list(F.struct("place", "digest", "size"))).alias("first")))
    own = numbered_turns(ordered, states, key).filter("place = 1 or place > head")

    def name(run: Run) -> bytes:
        return run.n.to_bytes(8, "big") + run.product.to_bytes(16, "big") if run.n else b""

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for row in batch.to_pylist():
                conv_id, run = row["conv_id"], Run()
                if row["place"] == 1:
                    rows.append((conv_id, 0, b"", None, 0, b""))
                for turn in (row["first"] or [])[:row["head"]]:
                    before, run = run, run.then(turn_run(turn["digest"]), key)
                    if row["place"] == 1:
                        rows.append((conv_id, run.n, name(run), name(before), turn["size"], turn["digest"]))
                if row["place"] > row["head"]:
                    own = Run(row["place"] - row["head"], int.from_bytes(row["own"], "big"))
                    whole, last = run.then(own, key), turn_run(row["digest"])
                    # Taking the last turn off again gives the prefix before it.
                    before = Run(whole.n - 1, (whole.product - last.product) * pow(key, -1, PRIME) % PRIME)
                    rows.append((conv_id, whole.n, name(whole), name(before), row["size"], row["digest"]))
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             [part.split()[0] for part in PATHS.split(", ")])

    return own.join(heads, "base", "left").mapInArrow(join_runs, PATHS)


def ending_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the SHA-256 of its ending conversations' ids, ascending, comma-joined.

    Sorted ids stream through the hash, so a node where very many conversations end needs no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(node: bytes, found) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()),
                                               "ends_sha256": pa.array([found.hexdigest()])})

        current, found = None, None
        for batch in batches:
            done: list[pa.RecordBatch] = []
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == current:
                    found.update(f",{conv_id}".encode())
                    continue
                if found:
                    done.append(out(current, found))
                current, found = node, hashlib.sha256(str(conv_id).encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if found:
            yield out(current, found)

    return (ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prefix_trie(turns: DataFrame, base: Column, head: Column, most_head: int) -> DataFrame:
    """The trie of conversations rebuilt from the first turns of another one and their own later turns.

    ``turns`` holds conv_id, turn, role and text. ``base`` names, from conv_id,
    the conversation whose first ``head`` turns (``most_head`` at most) replace
    as many of a conversation's own; a missing base gives none. One row per
    distinct sequence of first turns, the empty one included:

    * conv_id: the smallest conversation that starts with it; parent_conv_id likewise for the sequence before it
    * depth: its number of turns; n_convs: conversations that start with it
    * n_children, n_leaves: longer sequences by one turn, and sequences in its subtree without longer ones
    * saved_tokens: characters that its subtree holds once instead of once per conversation
    * ends_sha256: digest of the ids of the conversations that end here

    A null role or text counts as empty, turns without a number come first,
    and repeated rows are repeated turns. Rows without conv_id take no part,
    other columns are ignored, and an empty table gives no rows.
    """
    ordered = ordered_turns(turns, base, head)
    seed = 0
    while True:
        key = int.from_bytes(hashlib.sha256(f"turns {seed}".encode()).digest()[:15], "big")
        paths = stored(rebuilt_paths(ordered, key, most_head), "trie-paths")
        nodes = stored(paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
            F.count("*").alias("n_convs"), F.min("size").alias("size"),
            (F.min("digest") != F.max("digest")).alias("unequal")), "trie-nodes")
        if not nodes.filter("unequal").take(1):
            break
        seed += 1
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = (nodes.join(children.filter("node is not null"), "node", "left").fillna(0, ["n_children"])
             .withColumn("value", (F.col("n_convs") - 1) * F.col("size"))
             .withColumn("block", F.floor(F.col("depth") / DEPTHS_AT_ONCE)))

    # What the naming conversation's chain holds above each node.
    chain = Window.partitionBy("conv_id", "block").orderBy("depth")
    blocks = nodes.groupBy("conv_id", "block").agg(F.sum("value").alias("held")).withColumn(
        "earlier", F.sum("held").over(Window.partitionBy("conv_id").orderBy("block")) - F.col("held"))
    above = nodes.withColumn("above", F.sum("value").over(chain) - F.col("value")).join(
        blocks.drop("held"), ["conv_id", "block"]).withColumn("above", F.col("above") + F.col("earlier"))

    chains = nodes.groupBy("conv_id").agg(F.sum("value").alias("held"),
                                          F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    below = (paths.select("conv_id", "node").join(chains, "conv_id", "left").groupBy("node")
             .agg(F.sum("held").alias("held"), F.sum("leaves").alias("n_leaves")))
    ends = ending_digests(paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (above.join(below, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", (F.coalesce("held", F.lit(0)) - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations, each rebuilt on the first conversation of its hundred.

    How many turns come from there, 0 to 5, is drawn from the conversation's id.
    """
    return prefix_trie(read_table(spark, data_dir, "conversations"), F.expr("conv_id - conv_id % 100"),
                       F.expr("crc32(cast(cast(conv_id as string) as binary)) % 6"), most_head=5)
