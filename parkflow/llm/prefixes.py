"""The trie of conversations that begin alike, found block by block.

Turns are hashed first, so that only digests travel. Each conversation is cut
into blocks of a fixed number of turns, and a block's key hashes all turns up to
its end. Conversations with the same key share the whole way there, so equal
blocks are reduced to one before anything is compared turn by turn. A block
without siblings is a plain chain: its inner nodes have the block's own members.
Only where blocks with the same beginning diverge are the turn boundaries inside
them hashed as well, once for each distinct block.

Sums over subtrees double their reach with each round, so long conversations
take few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.corpus import stored

BLOCK_TURNS = 4
ROOT = hashlib.sha256(b"").digest()
BLOCKS = "conv_id long, block long, before binary, key binary, turns array<struct<digest: binary, bytes: long>>, ends boolean"
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
IDS_AT_ONCE = 10_000


def turn_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, opening, digest, bytes``: role and text hashed so that no two pairs look alike."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(40)).alias("opening"),
        F.unhex(F.sha2(whole.cast("binary"), 256)).alias("digest"), F.octet_length(text).cast("long").alias("bytes"),
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into blocks; only the block being read is held."""
    fields = ["conv_id", "block", "before", "key", "turns", "ends"]
    schema = pa.schema(zip(fields, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.struct([("digest", pa.binary()), ("bytes", pa.int64())])), pa.bool_())))
    conv, number, before, turns, out = None, 0, ROOT, [], []

    def closed(ends: bool) -> dict:
        key = hashlib.sha256(b"".join([before, *(t["digest"] for t in turns)])).digest()
        return dict(zip(fields, (conv, number, before, key, turns, ends)))

    for batch in batches:
        for row in batch.to_pylist():
            if row["conv_id"] != conv:
                if turns:
                    out.append(closed(True))
                conv, number, before, turns = row["conv_id"], 0, ROOT, []
            elif len(turns) == BLOCK_TURNS:
                out.append(closed(False))
                number, before, turns = number + 1, out[-1]["key"], []
            turns.append({"digest": row["digest"], "bytes": row["bytes"]})
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
            out = []
    if turns:
        yield pa.RecordBatch.from_pylist([closed(True)], schema=schema)


def _inner_nodes(blocks: DataFrame, diverging: bool) -> DataFrame:
    """One row per turn boundary of each distinct block: ``node, parent, depth, conv_id, n_convs, bytes``.

    In diverging blocks a node is known by the hash of all turns up to it, as
    siblings may share it. In a chain its place before the block's end will do.
    """
    def at(i: Column) -> Column:
        if not diverging:
            return F.when(i == F.size("turns"), F.col("key")).when(i == 0, F.col("before")).otherwise(F.concat("key", i.cast("string").cast("binary")))
        joined = F.aggregate(F.slice("turns", 1, i), F.col("before"), lambda whole, t: F.concat(whole, t["digest"]))
        return F.when(i == 0, F.col("before")).otherwise(F.unhex(F.sha2(joined, 256)))

    boundaries = F.transform("turns", lambda t, i: F.struct(at(i + 1).alias("node"), at(i).alias("parent"), (F.col("block") * BLOCK_TURNS + i + 1).alias("depth"), t["bytes"].alias("bytes")))
    return blocks.select("conv_id", "n_convs", F.inline(boundaries))


def _ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the ids of each node's ending conversations, in order, hashed.

    Sorted ids are first joined to chunks of bounded size by all tasks, so the
    task that hashes a node with very many of them reads few rows.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"node": node, "first": ids[0], "ids": ",".join(map(str, ids))}])

        for batch in batches:
            for next_node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (next_node != node or len(ids) == IDS_AT_ONCE):
                    yield chunk()
                    ids = []
                node = next_node
                ids.append(conv_id)
        if ids:
            yield chunk()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["node"] != node:
                    if state:
                        done.append({"node": node, "ends_sha256": state.hexdigest()})
                    node, state = row["node"], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(row["ids"].encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])

    order = ["node", "conv_id"]
    chunks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, "node binary, first long, ids string")
    return chunks.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, deepest: int) -> DataFrame:
    """Sum ``n_leaves`` and ``saved_tokens`` over each node's subtree.

    ``up`` is the owner of the ancestor ``reach`` levels above. A node that has
    summed the levels within its reach adds what the nodes just beyond it have.
    """
    reach = 1
    nodes = nodes.withColumn("up", F.col("parent_conv_id"))
    while reach <= deepest:
        below = nodes.where(F.col("depth") >= reach).groupBy(F.col("up").alias("conv_id"), (F.col("depth") - reach).alias("depth")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved")
        )
        above = nodes.select(F.col("conv_id").alias("up"), (F.col("depth") + reach).alias("depth"), F.col("up").alias("next_up"))
        summed = nodes.join(below, ["conv_id", "depth"], "left").withColumns({
            "n_leaves": F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)), "saved_tokens": F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)),
        }).drop("more_leaves", "more_saved")
        reach *= 2
        if reach <= deepest:
            summed = summed.join(above, ["up", "depth"], "left").drop("up").withColumnRenamed("next_up", "up")
        nodes = stored(summed, "prefix-sums")
    return nodes.drop("up")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``conv_id, turn, role, text``.

    A node is a sequence of first turns; the root is the empty one. Turns are
    ordered by ``turn``, null first, ties by role and the first 40 characters, and
    repeated rows are turns of their own. A null role or text is empty; rows without ``conv_id``
    take no part. ``conversations`` may list further ids in ``conv_id``: those
    without turns belong to the root alone. Other columns are ignored.

    Returns per node ``conv_id`` (its smallest member, which with ``depth`` names
    the node), ``parent_conv_id``, ``n_convs`` members, ``n_children``, and over
    its subtree ``n_leaves`` and ``saved_tokens``, the bytes of last turns that
    members beyond the first need not store again. ``ends_sha256`` hashes the
    comma-joined ids of the conversations that end at the node.
    """
    spark = turns.sparkSession
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "opening", "digest"]
    sorted_turns = turn_digests(turns).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "digest", "bytes")
    cut = stored(sorted_turns.mapInArrow(_blocks, BLOCKS), "turn-blocks")
    ids = cut.where("block = 0").select("conv_id")
    bare = None
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        bare = stored(listed.join(ids, "conv_id", "left_anti"), "conversations-without-turns")
        ids = ids.union(bare)
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()
    if not root["n_convs"]:
        return spark.createDataFrame([], NODES)

    blocks = stored(cut.groupBy("before", "key").agg(F.min(F.struct("conv_id", "block", "turns")).alias("first"), F.count(F.lit(1)).alias("n_convs")).select(
        "before", "key", "first.*", "n_convs"), "distinct-blocks")
    alone = blocks.groupBy("before").agg(F.count(F.lit(1)).alias("siblings")).where("siblings = 1").select("before")
    chains = _inner_nodes(blocks.join(alone, "before", "left_semi"), diverging=False)
    forks = _inner_nodes(blocks.join(alone, "before", "left_anti"), diverging=True).groupBy("node", "parent", "depth", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")
    )
    top = spark.createDataFrame([(ROOT, None, 0, 0, root["conv_id"], root["n_convs"])], "node binary, parent binary, depth long, bytes long, conv_id long, n_convs long")
    nodes = stored(chains.select(*top.columns).unionByName(forks).unionByName(top), "prefixes")

    ends = cut.where("ends").select(F.col("key").alias("node"), "conv_id")
    if bare is not None:
        ends = ends.union(bare.select(F.lit(ROOT).alias("node"), "conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(children, "node", "left").join(_ends(ends), "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
    found = stored(found, "prefix-nodes")
    return _subtree_sums(found, found.agg(F.max("depth")).first()[0]).select(*[c.split()[0] for c in NODES.split(", ")])
