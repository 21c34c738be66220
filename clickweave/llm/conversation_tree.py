"""The tree of beginnings that conversations share, with what a cache of shared beginnings would save.

Every shard holds an index from a position and the turn standing there to the set of its conversations, as
the bits of one number. From a node down, the set of the node intersected with the sets of the next position
gives its children, depth first. Equal conversations share one bit.

A beginning shared by very many conversations would fill a shard. Such beginnings are counted beforehand, and
shards start below them; what they need to know of the nodes in the shards is added up afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickweave.llm.tables import staged

#: Different conversations below a node that one shard may hold, and turns that a shard is meant to hold.
SHARED, SHARD_TURNS = 1024, 1 << 16


def as_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (role, text) in the order of ``turn``, null first, from one row for each turn.

    Null roles and texts become empty. Turns of equal number are ordered by role and text, and repeated rows
    are turns of their own.
    """
    row = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    held = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return held.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each conversation a digest of every turn, one of every beginning, and the bytes of every text."""
    for batch in batches:
        rows = []
        for turns in batch.column("turns"):
            path, own, sizes = [b""], [], []
            for turn in turns.as_py() or []:
                role, text = ((turn or {}).get(c) or "" for c in ("role", "text"))
                text = text.encode()
                own.append(blake2b(role.encode() + b"\xff" + text, digest_size=16).digest())  # no UTF-8 text has this byte
                path.append(blake2b(path[-1] + own[-1], digest_size=16).digest())
                sizes.append(len(text))
            rows.append((path[-1], own, path[1:], sizes))
        types = pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64())
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "sequence", "turns", "path", "sizes"])


_NUMBERS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = pa.schema([*((name, pa.int64()) for name in _NUMBERS), ("sequence", pa.binary()), ("above", pa.binary())])


def _grown(table: pa.Table) -> pa.Table:
    """All nodes of a shard from its topmost ones down; those name the node ``above`` instead of a parent."""
    rows = sorted(table.to_pylist(), key=lambda r: (-len(r["turns"]), r["conv_id"]))  # the shorter a conversation, the higher its bit
    index, tops = defaultdict(int), defaultdict(int)
    for bit, row in enumerate(rows):
        tops[row["top"]] |= 1 << bit
        for place in range(row["level"] + 1, len(row["turns"])):
            index[place, row["turns"][place]] |= 1 << bit
    waiting = [(held, rows[held.bit_length() - 1]["level"] + 1, None) for held in tops.values()]
    nodes = []
    while waiting:
        held, depth, parent = waiting.pop()
        shortest = rows[held.bit_length() - 1]
        end = shortest if len(shortest["turns"]) == depth else None
        node = {"conv_id": end and end["conv_id"], "depth": depth, "n_convs": held.bit_count(), "n_children": 0, "n_leaves": 0, "saved_tokens": 0}
        node |= {"sequence": end and end["sequence"], "above": shortest["above"] if parent is None else None}
        nodes.append((node, parent, shortest["sizes"][depth - 1], [end["copies"] - 1 if end else 0]))
        left = held ^ (1 << held.bit_length() - 1) if end else held
        while left:
            member = rows[(left & -left).bit_length() - 1]
            child = left & index[depth, member["turns"][depth]]
            waiting.append((child, depth + 1, len(nodes) - 1))
            node["n_children"] += 1
            left ^= child
    for node, parent, size, copies in reversed(nodes):  # children come after their parents
        node["n_convs"] += copies[0]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * size
        if parent is not None:
            over, _, _, further = nodes[parent]
            further[0] += copies[0]
            over["conv_id"] = node["conv_id"] if over["conv_id"] is None else min(over["conv_id"], node["conv_id"])
            over["n_leaves"] += node["n_leaves"]
            over["saved_tokens"] += node["saved_tokens"]
    found = [node | {"parent_conv_id": None if parent is None else nodes[parent][0]["conv_id"]} for node, parent, _, _ in nodes]
    return pa.Table.from_pylist(found, _NODES)


def _shared_beginnings(distinct: DataFrame) -> DataFrame:
    """Beginnings of over ``SHARED`` different conversations, and the empty one: their node's own values, and its ``parent``."""
    place = F.col("depth")
    steps = distinct.select("conv_id", "copies", "sequence", F.size("path").alias("length"), "path", "sizes", F.explode(F.sequence(F.lit(0), F.size("path"))).alias("depth"))
    before = lambda n: F.when(n > 0, F.get("path", n - 1)).when(n == 0, F.lit(b""))
    steps = steps.select("conv_id", "copies", "depth", before(place).alias("node"), before(place - 1).alias("parent"), F.coalesce(F.get("sizes", place - 1), F.lit(0)).alias("size"), F.when(place == F.col("length"), F.col("sequence")).alias("sequence"))
    nodes = steps.groupBy("node", "parent", "depth", "size").agg(F.count("*").alias("different"), F.sum("copies").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("sequence").alias("sequence"))
    return staged(nodes.where((F.col("different") > SHARED) | (F.col("depth") == 0)).drop("different"))


def _shared_nodes(shared: DataFrame, distinct: DataFrame, grown: DataFrame) -> DataFrame:
    """The nodes of shared beginnings, with the sums over all that lies below them."""
    below = grown.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    inner = shared.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("inner"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    own = shared.join(below, "node", "left").join(inner, "node", "left").withColumns(
        {"n_children": zero("n") + zero("inner"), "leaves": zero("leaves"), "saved": zero("saved") + (F.col("n_convs") - 1) * F.col("size")})
    own = staged(own)
    path = own.join(distinct.select("conv_id", "path"), "conv_id").select("leaves", "saved", F.explode(F.concat(F.array(F.lit(b"")), F.slice("path", 1, F.col("depth")))).alias("node"))
    sums = path.groupBy("node").agg(F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return own.join(sums, "node").join(parents, "parent", "left")


def prefix_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all beginnings of conversations, and for each ``conv_id`` the ``sequence`` at whose node it ends.

    ``conversations`` has one row for each ``conv_id``, with its ``turns`` (role, text); null turns, roles and
    texts are empty, and other columns are ignored. The root stands for the empty beginning, and conversations
    without turns end there. An empty table has no nodes.

    A node is known by its least member ``conv_id`` and its ``depth``. ``n_convs`` counts its members,
    ``n_children`` and ``n_leaves`` the nodes right below it and the childless ones in its subtree.
    ``saved_tokens`` adds up, over the subtree, the bytes of a node's last text for each member but one.
    ``sequence`` is null where no conversation ends.
    """
    digested = staged(conversations.select("conv_id", "turns").mapInArrow(_digested, "conv_id bigint, sequence binary, turns array<binary>, path array<binary>, sizes array<bigint>"))
    one = F.min_by(F.struct("conv_id", "turns", "path", "sizes"), "conv_id").alias("one")
    distinct = staged(digested.groupBy("sequence").agg(one, F.count("*").alias("copies")).select("sequence", "copies", "one.*"))
    shared = _shared_beginnings(distinct)

    steps = distinct.select("sequence", F.posexplode("path").alias("place", "node"))
    levels = steps.join(shared.select("node"), "node").groupBy("sequence").agg(F.max(F.col("place") + 1).alias("level"))
    level = F.coalesce("level", F.lit(0))
    routed = distinct.join(levels, "sequence", "left").withColumn("level", level).where(F.size("path") > F.col("level"))
    shards = (distinct.agg(F.sum(F.size("turns"))).first()[0] or 0) // SHARD_TURNS + 1
    routed = routed.withColumns({"top": F.get("path", F.col("level")), "above": F.when(F.col("level") > 0, F.get("path", F.col("level") - 1)).otherwise(F.lit(b""))})
    routed = routed.drop("path").withColumn("shard", F.pmod(F.xxhash64("top"), F.lit(shards)))
    grown = staged(routed.groupBy("shard").applyInArrow(_grown, from_arrow_schema(_NODES)))

    top = _shared_nodes(shared, distinct, grown)
    over = shared.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    grown = grown.join(over, "above", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    columns = [*_NUMBERS, "sequence"]
    return grown.select(*columns).unionByName(top.select(*columns)), digested.select("conv_id", "sequence")


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of lists that come in pieces, one after another, so that no list is ever held whole."""
    own, state = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("sequence").to_pylist(), batch.column("piece").to_pylist()):
            if key == own:
                state.update(b"," + piece.encode())
                continue
            if state:
                done.append((own, state.hexdigest()))
            own, state = key, sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["sequence", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([own], pa.binary()), pa.array([state.hexdigest()])], ["sequence", "ends_sha256"])


def end_list_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each ``sequence``: the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    Ids are put in order and joined in pieces of at most 4,096, in parallel; only the pieces of a list meet in one task.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy("sequence", F.shiftright("conv_id", 12).alias("number")).agg(ids.alias("piece"))
    ordered = pieces.repartition("sequence").sortWithinPartitions("sequence", "number")
    return ordered.select("sequence", "piece").mapInArrow(_hashed, "sequence binary, ends_sha256 string")


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Nodes with the digest of the conversations that end there; without any, that of the empty text."""
    joined = nodes.join(staged(end_list_digests(ends)), "sequence", "left").drop("sequence")
    return joined.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())))
