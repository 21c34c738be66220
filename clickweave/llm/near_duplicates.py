"""Near-duplicate documents by weighted MinHash signatures, banding and exact verification.

A document is its set of five-word shingles, once all of equal weight and once weighted by damped counts. Each shingle sends a Poisson
stream of arrivals, at a rate of its weight, to random registers; a register keeps the shingle that
came first, and a stream ends once it can't be first anywhere. Registers of two documents agree with
the chance given by their probability Jaccard similarity.

Equal texts count once. Registers form bands, and documents that agree in a whole band share a bucket. In each
bucket all members are compared with two: the document that shares most buckets with others, which is
the centre of a group of copies, and one drawn with a chance that grows with that number, another in
each bucket. That links most copies at a cost that grows with the number of members, not of pairs. Members of a bucket
that are in different classes after that are compared with each other in blocks of bounded size, so that copies which are
similar to each other but not to a centre meet too. Comparisons are verified on the whole shingle sets; connected
documents form a class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import textarrays as T
from clickweave.llm.tables import broadcast_within, checkpointed, map_texts, read_table
from clickweave.operators.components import connected_components

SHINGLE = 5
BANDS, ROWS = 20, 5
#: Up to so many ids of documents to compare are broadcast; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Shingles in a block of texts that are compared with each other, and those that a text counts for besides its own.
BLOCK, PER_TEXT = 1_000_000, 500
#: Shingles for which a block's texts are compared at a time.
WIDTH = 4096


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Hashes of all runs of five words of each text, A-Z in lower case; fewer words are one shingle, none give none."""
    data, bounds = T.joined(texts)
    data = T.LOWER[data]
    starts, ends, cuts = T.word_bounds(data, bounds)
    words = T.span_hashes(data, starts, ends)
    return [T.gram_hashes(words[a:b], min(SHINGLE, b - a)) if b > a else words[:0] for a, b in zip(cuts[:-1], cuts[1:])]


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """For each register the element that arrives there first; elements are distinct hashes."""
    first, winner = np.full(registers, np.inf), np.zeros(registers, np.uint64)
    clock, state = np.zeros(len(elements)), elements
    while len(elements):
        state = T.mixed(state + np.uint64(0x9E3779B97F4A7C15))
        clock = clock - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights
        register = (T.mixed(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, register, clock)
        won = clock == first[register]
        winner[register[won]] = elements[won]
        going = clock < first.max()
        elements, weights, clock, state = elements[going], weights[going], clock[going], state[going]
    return winner


def band_keys(found: np.ndarray) -> np.ndarray:
    """A key for each band of registers, and for each pair of adjoining bands."""
    if not len(found):
        return np.zeros(0, np.int64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in T.mixed(found).reshape(BANDS, ROWS).T:
        keys = T.mixed(keys + column)
    return np.concatenate([keys, T.mixed(keys[::2] + T.mixed(keys[1::2]))]).view(np.int64)


def _keys(texts: pa.Array) -> list[list]:
    keys, weights = [], []
    for found in shingles(texts):
        elements, counts = np.unique(found, return_counts=True)
        # links are defined on plain sets, so those have bands of their own wherever weights differ
        weighings = [np.ones(len(elements)), 1 + np.log2(counts)][: 1 + bool((counts > 1).any())]
        keys.append(np.unique([band_keys(signature(elements, weights) if len(elements) else elements) for weights in weighings]))
        weights.append(len(elements) + PER_TEXT)
    return [keys, weights]


def _comparisons(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of a member and the centre of its bucket, and the members that are no centre, from rows of ``bucket``, ``node`` and ``weight``."""
    shared = members.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    members = checkpointed(members.join(shared, "bucket"))
    reach = members.groupBy("node").agg(F.sum("held").alias("reach"))
    chance = F.pmod(F.xxhash64("bucket", "node"), F.lit(1 << 20)) + 1
    centres = members.join(reach, "node").groupBy("bucket").agg(
        F.array(F.max(F.struct("reach", "node"))["node"], F.max(F.struct(F.col("reach") * chance, "node"))["node"]).alias("centres")
    )
    members = members.join(checkpointed(centres), "bucket")
    pairs = members.select("node", F.explode(F.array_distinct("centres")).alias("centre")).where("node != centre")
    others = members.where("held > 2 and not array_contains(centres, node)").select("bucket", "node", "weight")
    return pairs.select(F.greatest("node", "centre").alias("node"), F.least("node", "centre").alias("centre")).distinct(), others


def _blocks(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``block``, so that any two members of a bucket that differ in class share a block.

    A bucket is one block if it is small. Others are cut in parts, and each two parts form a block; a class that is
    large itself has its own parts, which don't meet each other.
    """
    members = checkpointed(members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node")))
    buckets = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.sum("weight").alias("total"))
    members = checkpointed(members.join(checkpointed(buckets.where("least < most").select("bucket", "total")), "bucket"))
    small, wide = members.where(F.col("total") <= BLOCK), members.where(F.col("total") > BLOCK)
    # wide buckets, large classes and parts number at most a few for each BLOCK shingles
    large = wide.groupBy("bucket", "component").agg(F.sum("weight").alias("own")).where(F.col("own") > BLOCK)
    large = broadcast_within(checkpointed(large.select("bucket", "component", F.col("component").cast("string").alias("room"))), BROADCAST_IDS)
    wide = wide.join(large, ["bucket", "component"], "left").withColumn("room", F.coalesce("room", F.lit("")))
    rooms = checkpointed(wide.groupBy("bucket", "room").agg(F.ceil(F.sum("weight") / BLOCK).alias("parts")))
    parts = rooms.select("bucket", "room", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    parts = parts.select("bucket", F.struct("room", "part").alias("one"))
    met = parts.join(parts.withColumnRenamed("one", "two"), "bucket").where("one <= two and (one.room != two.room or one.room = '')")
    met = met.select("bucket", F.xxhash64("bucket", "one", "two").alias("block"), F.explode(F.array_distinct(F.array("one", "two"))).alias("one"))
    met = broadcast_within(checkpointed(met.select("bucket", "one.room", "one.part", "block")), BROADCAST_IDS)
    wide = wide.join(broadcast_within(rooms, BROADCAST_IDS), ["bucket", "room"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    return small.select("node", F.col("bucket").alias("block")).unionByName(wide.join(met, ["bucket", "room", "part"]).select("node", "block"))


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set of distinct numbers the first one that it is linked to, directly or not."""
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners, columns = owners[held[columns] > 1], (np.cumsum(held > 1) - 1)[columns[held[columns] > 1]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, columns[-1] + 1 if len(columns) else 0, WIDTH):
        a, b = np.searchsorted(columns, [start, start + WIDTH])
        has = np.zeros((len(sets), min(WIDTH, columns[-1] + 1 - start)), np.float32)
        has[owners[a:b], columns[a:b] - start] = 1
        common += has @ has.T
    links = common >= similarity * (sizes[:, None] + sizes - common)
    first, left = np.arange(len(sets)), np.ones(len(sets), bool)
    for root in range(len(sets)):
        reached = np.array([root]) if left[root] else np.zeros(0, int)
        while len(reached):
            left[reached], first[reached] = False, root
            reached = np.flatnonzero(links[reached].any(axis=0) & left)
    return first


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Classes of texts: ``node`` (a 64-bit hash of the text) and ``component``, the least node of its class.

    Texts of one class are linked by pairs whose shingle sets have a Jaccard similarity of
    ``similarity`` or more. Texts that link to no other text aren't listed, nor are texts without words.
    """
    texts = documents.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("node"), "text")
    keyed = map_texts(texts, ["node"], "buckets array<bigint>, weight bigint", _keys)
    keyed = checkpointed(keyed.groupBy("node").agg(F.first("buckets").alias("buckets"), F.first("weight").alias("weight")))
    pairs, others = _comparisons(keyed.select("node", "weight", F.explode("buckets").alias("bucket")))
    pairs = checkpointed(pairs)
    wanted = checkpointed(pairs.select("node").union(pairs.select("centre")).distinct())
    compared = texts.join(broadcast_within(wanted, BROADCAST_IDS), "node").dropDuplicates(["node"])
    sets = lambda batch: [[np.unique(x.astype(np.uint32)).view(np.int32) for x in shingles(batch)]]
    sets = checkpointed(map_texts(compared, ["node"], "shingles array<int>", sets))
    both = pairs.join(sets, "node").join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("others")), "centre")
    common = F.size(F.array_intersect("shingles", "others"))
    links = both.withColumn("common", common).where(F.col("common") >= similarity * (F.size("shingles") + F.size("others") - F.col("common")))
    classes = checkpointed(connected_components(links.select(F.col("node").alias("a"), F.col("centre").alias("b"))))

    def compare(block: pa.Table) -> pa.Table:
        nodes, found = block["node"].to_numpy(), block["shingles"].combine_chunks()
        first = linked(np.split(found.flatten().to_numpy(), np.cumsum(found.value_lengths().to_numpy())[:-1]), similarity)
        return pa.table({"a": nodes, "b": nodes[first]}).filter(pa.array(first != np.arange(len(first))))

    more = checkpointed(_blocks(others, classes).join(sets, "node").groupBy("block").applyInArrow(compare, "a bigint, b bigint"))
    return classes if more.isEmpty() else connected_components(more.union(classes.select("node", "component")))


def with_duplicate_class(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Adds ``text_class``: equal for documents with equal or nearly equal texts, null for texts without words.

    A column of that name is replaced. Repeated rows and null doc_ids count like other rows.
    """
    classes = near_duplicate_classes(documents, similarity)
    node = F.when(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.xxhash64("text"))
    classes = broadcast_within(checkpointed(classes.select(F.col("node").alias("__node"), F.col("component").alias("__class"))), BROADCAST_IDS)
    labelled = documents.drop("text_class").withColumn("__own", node).join(classes, F.col("__own") == F.col("__node"), "left")
    return labelled.withColumn("text_class", F.coalesce("__class", "__own")).drop("__own", "__node", "__class")


def drop_near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class of equal and near-equal texts: the one with the least doc_id, null last.

    Texts without words all stay. Of rows equal in doc_id and text one stays. Columns are unchanged.
    """
    row = F.xxhash64("doc_id", "text")
    rank = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), F.col("row"))
    labelled = with_duplicate_class(documents.select("doc_id", "text"), similarity).where("text_class is not null")
    labelled = checkpointed(labelled.select("text_class", "doc_id", row.alias("row"))).withColumn("rank", rank)
    first = checkpointed(labelled.groupBy("text_class").agg(F.min("rank").alias("first")))  # so that Spark can split a large class in the join
    labelled = labelled.join(first, "text_class")
    later = checkpointed(labelled.where("rank != first").select(F.col("row").alias("__row")).distinct())
    repeated = checkpointed(labelled.where("rank = first").groupBy(F.col("row").alias("__row")).count().where("count > 1").select("__row"))
    kept = documents.withColumn("__own", row)
    same = F.col("__own") == F.col("__row")
    kept = kept.join(broadcast_within(later, BROADCAST_IDS), same, "left_anti")
    if not repeated.isEmpty():
        repeated = broadcast_within(repeated, BROADCAST_IDS)
        kept = kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["__own"]))
    return kept.drop("__own")


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the least doc_id of its class of equal and near-equal texts, and the size of the class."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labelled = checkpointed(with_duplicate_class(documents).select("doc_id", "text_class"))
    classes = checkpointed(labelled.groupBy("text_class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")))
    alone = F.col("text_class").isNull()
    return labelled.join(classes.where("text_class is not null"), "text_class", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.when(alone, 1).otherwise(F.col("class_size")).alias("class_size")
    )
