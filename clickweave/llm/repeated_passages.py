"""Removing repeated passages: every byte inside a long string that also starts earlier in the corpus.

Strings of ``LENGTH`` bytes are compared by suffix arrays, one for each shard. To bring equal strings
together without comparing shards pairwise, each string is sent where its anchor goes: the least hash of
its ``GRAM``-byte grams. Consecutive strings with one anchor form a region. Anchors that occur once in the
corpus can't be in a repeated string and stay out, equal regions collapse to the first of them, and the
rest go to shards of bounded size. An anchor with too many regions is split over several shards, whose
sorted strings are then merged by a digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import textarrays as T
from clickweave.llm.tables import map_texts, read_table, staged

#: Bytes of a string that counts as repeated, and of the grams that anchor it.
LENGTH, GRAM = 100, 20
#: Bytes of text that a suffix array is built for, and regions of one anchor that share a shard.
SHARD_BYTES, SHARD_REGIONS = 1 << 20, 4096
_RUNS = "anchors array<bigint>, contents array<bigint>, starts array<int>, counts array<int>, times array<int>"


def _runs(texts: pa.Array) -> list[pa.Array]:
    """Of each text, LENGTH bytes or longer, the regions: anchor, hash of the bytes, first string, number of strings, places of the anchor."""
    data, bounds = T.joined(texts)
    grams = T.gram_hashes(data, GRAM)
    width = LENGTH - GRAM + 1
    least = T.window_minima(grams, width)
    new = np.append(True, least[1:] != least[:-1])
    new[bounds[:-1]] = True
    starts = np.flatnonzero(new)
    text = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(least)), bounds[text + 1] - LENGTH + 1)
    inside = ends > starts  # strings that run on into the next text don't count
    starts, ends, text = starts[inside], ends[inside], text[inside]
    anchors = least[starts]
    # in periodic text an anchor stands at several places of one region
    most = ~T.window_minima(~np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)]), width)
    held = np.flatnonzero(grams == most)
    values, rank = np.unique(grams[held], return_inverse=True)
    keys = np.sort(rank.astype(np.int64) * len(data) + held)
    first = np.searchsorted(values, anchors) * len(data)
    times = np.searchsorted(keys, first + ends + width - 1) - np.searchsorted(keys, first + starts)
    contents = T.span_hashes(data, starts, ends + LENGTH - 1)
    limits = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    columns = (anchors.view(np.int64), contents.view(np.int64), (starts - bounds[text]).astype(np.int32), (ends - starts).astype(np.int32), times.astype(np.int32))
    return [pa.ListArray.from_arrays(limits, pa.array(x)) for x in columns]


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` bytes; equal beginnings have equal ranks.

    Larsson and Sadakane's refinement: suffixes sorted by h bytes are sorted by up to 2h with the ranks
    of the suffixes h further on, and only groups that are still tied are touched again.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    depth = min(8, length)
    keys = np.zeros(len(data), np.uint64)
    for i in range(depth):
        keys = keys << np.uint64(8) | padded[i : i + len(data)]
    tied = np.argsort(keys)
    ranks = np.full(len(data) + length, -1, np.int64)  # nothing follows the last byte
    groups, seconds = np.zeros(len(data), np.int64), keys[tied]
    while True:
        new = np.append(True, (groups[1:] != groups[:-1]) | (seconds[1:] != seconds[:-1]))
        starts = np.flatnonzero(new)
        outer = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        within = starts - outer[np.searchsorted(outer, starts, side="right") - 1]
        sizes = np.diff(np.append(starts, len(tied)))
        ranks[tied] = np.repeat(groups[starts] + within, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        if depth == length or not len(tied):
            return ranks[: len(data)]
        step = min(depth, length - depth)
        tied = tied[np.argsort(ranks[tied] * len(ranks) + ranks[tied + step])]
        groups, seconds = ranks[tied], ranks[tied + step]
        depth += step


_FOUND = "id bigint, text_key bigint, start int, end int, digest bigint"


def _repeated(table: pa.Table) -> pa.Table:
    """Removed spans of a shard's regions; for anchors split over shards also the first place of every string, with its digest."""
    table = table.sort_by([("id", "ascending"), ("text_key", "ascending"), ("start", "ascending")]).combine_chunks()
    place = np.stack([table[c].to_numpy() for c in ("id", "text_key", "start")])
    table = table.filter(pa.array(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0)))).combine_chunks()  # rows of a document given twice
    data, bounds = T.joined(table["region"].combine_chunks() if table.num_rows > 1 else pa.concat_arrays(table["region"].chunks))
    counts, starts = table["count"].to_numpy(), table["start"].to_numpy()
    region = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = bounds[:-1][region] + offset  # of all strings, in corpus order
    ranks = suffix_ranks(data, LENGTH)[places]
    order = np.argsort(ranks, kind="stable")
    later = np.zeros(len(places), bool)
    later[order[1:]] = ranks[order[1:]] == ranks[order[:-1]]
    edge = later & ~(np.append(False, later[:-1]) & (offset > 0))
    last = later & ~(np.append(later[1:], False) & np.append(offset[1:] > 0, False))
    begin, end = np.flatnonzero(edge), np.flatnonzero(last)
    firsts = np.flatnonzero(~later & table["split"].to_numpy(zero_copy_only=False)[region])
    rows, at = np.concatenate([region[begin], region[firsts]]), np.concatenate([offset[begin], offset[firsts]])
    until = np.concatenate([offset[end], offset[firsts]]) + LENGTH
    digests = T.gram_hashes(data, LENGTH)[places[firsts]].view(np.int64) if len(firsts) else np.zeros(0, np.int64)
    digest = pa.array(np.concatenate([np.zeros(len(begin), np.int64), digests]), mask=np.arange(len(rows)) < len(begin))
    ids = [table[c].take(pa.array(rows)).combine_chunks() for c in ("id", "text_key")]
    return pa.table([*ids, pa.array(starts[rows] + at, pa.int32()), pa.array(starts[rows] + until, pa.int32()), digest], ["id", "text_key", "start", "end", "digest"])


def _merged(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that spans cover together."""
    starts, ends = (spans.field(i).to_numpy() for i in range(2))
    order = np.argsort(starts, kind="stable")
    starts, upto = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] > upto[:-1])
    return starts[opens], upto[np.append(opens[1:], True)]


def _merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        merged = [[{"start": a, "end": b} for a, b in zip(*map(np.ndarray.tolist, _merged(spans.values)))] for spans in rows["spans"]]
        yield rows.set_column(2, "spans", pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))))


def order_key(documents: DataFrame) -> list[F.Column]:
    """``id`` and ``text_key``, which tell documents apart and order them; the latter matters if doc_ids repeat."""
    repeated = not documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))), F.xxhash64("text") if repeated else F.lit(0).cast("long")]


def find_repeated(documents: DataFrame, key: list[F.Column]) -> DataFrame:
    """``spans`` (start, end) of repeated bytes for each ``id`` and ``text_key`` that has some, in order.

    Rows equal in doc_id and text count as one document. A null doc_id comes before all others, and texts
    under one doc_id are ordered by their hash.
    """
    texts = documents.where(F.octet_length("text") >= LENGTH).select(key[0].alias("id"), key[1].alias("text_key"), "text")
    runs = map_texts(texts, ["id", "text_key"], _RUNS, _runs)
    often = runs.select(F.explode(F.arrays_zip("anchors", "times")).alias("x")).groupBy(F.col("x.anchors").alias("anchor")).agg(F.sum("x.times").alias("times")).where("times > 1")
    runs = runs.select("id", "text_key", F.explode(F.arrays_zip("anchors", "contents", "starts", "counts", "times")).alias("x"))
    runs = runs.selectExpr("id", "text_key", "x.anchors as anchor", "x.contents as content", "x.starts as start", "x.counts as count", "x.times > 1 as periodic")
    runs = staged(runs.join(often.select("anchor"), "anchor"))

    place = F.struct("id", "text_key", "start")
    first = staged(runs.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.first("count").alias("count"), F.first("periodic").alias("periodic")))
    copies = runs.join(first.select("anchor", "content", "first"), ["anchor", "content"]).where(place != F.col("first"))
    copies = copies.select("id", "text_key", "start", (F.col("start") + F.col("count") + LENGTH - 1).alias("end"))

    regions = first.groupBy("anchor").agg(F.count("*").alias("regions"))
    compared = first.join(regions, "anchor").where("regions > 1 or periodic")
    parts = F.ceil(F.col("regions") / SHARD_REGIONS)
    compared = staged(compared.select("first.*", "count", (parts > 1).alias("split"), F.xxhash64("anchor", F.pmod("content", parts)).alias("shard")))
    total = compared.agg(F.coalesce(F.sum(F.col("count") + LENGTH), F.lit(0))).first()[0]
    wanted = compared.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "count", "split", "shard")).alias("regions"))
    cut = texts.join(wanted, ["id", "text_key"]).select("id", "text_key", F.col("text").cast("binary").alias("bytes"), F.explode("regions").alias("x"))
    cut = cut.select("id", "text_key", "x.start", "x.count", "x.split", F.pmod("x.shard", F.lit(total // SHARD_BYTES + 1)).alias("shard"), F.substring("bytes", F.col("x.start") + 1, F.col("x.count") + LENGTH - 1).alias("region"))
    found = staged(cut.groupBy("shard").applyInArrow(_repeated, _FOUND))

    strings = found.where("digest is not null")
    earliest = strings.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("shards")).where("shards > 1")
    merged = strings.join(earliest, "digest").where(place != F.col("first")).select("id", "text_key", "start", "end")
    spans = copies.unionByName(found.where("digest is null").drop("digest")).unionByName(merged)
    spans = spans.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return staged(spans.mapInArrow(_merge_all, spans.schema))


def _without(rows: pa.Array) -> Iterator[list]:
    """Of each text the bytes that stay, its length, and number and length of the removed runs."""
    result = []
    for text, spans in zip(rows.field("text").to_pylist(), rows.field("spans")):
        data, kept, removed, runs, reach = (text or "").encode(), [], 0, 0, 0
        if spans.is_valid and len(spans.values):
            for start, end in zip(*(spans.values.field(i).to_pylist() for i in range(2))):
                kept.append(data[reach:start])
                removed, runs, reach = removed + end - start, runs + 1, end
        kept.append(data[reach:])
        result.append((b"".join(kept), len(data), removed, runs))
    return zip(*result)


def remove_repeated(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to the columns ``keep`` (all by default).

    Removed is every byte covered by a string of LENGTH bytes that also starts earlier: in a document of
    smaller doc_id, or earlier in the same one. Strings are judged on the texts as they were. Columns of
    the added names are replaced. Null and empty texts keep nothing and lose nothing.
    """
    key = order_key(documents)
    spans = find_repeated(documents.select("doc_id", "text"), key).withColumnsRenamed({"id": "__id", "text_key": "__key"})
    own = (key[0] == F.col("__id")) & (key[1] == F.col("__key"))
    names = [c for c in (documents.columns if keep is None else keep) if c != "text"]
    joined = documents.withColumnRenamed("spans", "own spans").join(spans, own, "left")
    return map_texts(joined.withColumn("text", F.struct("text", "spans")), [{"spans": "own spans"}.get(c, c) for c in names], "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint", _without)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what repeated passages take from it, and the digest of what is left."""
    left = remove_repeated(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
