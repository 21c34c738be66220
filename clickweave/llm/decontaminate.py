"""Benchmark decontamination: which documents contain passages of benchmark items.

Both sides are winnowed: of every ``window - gram + 1`` consecutive hashes of ``gram`` words, the
least is kept as a fingerprint, so any shared run of ``window`` words shares a fingerprint. Equal
fingerprints are extended word by word in both directions, comparing the words themselves.

The benchmark is the query set. It is sent to the executors in blocks of bounded size, and every
block is held against all documents where they lie, so documents are never shuffled and no
passage, however common, gathers rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm import textarrays as T
from clickweave.llm.tables import checkpointed, read_table

ADDED = "n_words bigint, n_hit bigint, overlaps array<struct<item_id: string, start: int, end: int>>"
_NEVER = np.uint64(2**64 - 1)


@dataclass
class Fingerprints:
    """Fingerprints of the items that share one guaranteed run length, sorted by hash."""

    gram: int
    hashes: np.ndarray
    items: np.ndarray
    positions: np.ndarray


@dataclass
class ItemBlock:
    """A bounded part of the benchmark: ids, words and fingerprints by run length."""

    ids: list[str | None] = field(default_factory=list)
    words: list[list[bytes]] = field(default_factory=list)
    by_run: dict[int, Fingerprints] = field(default_factory=dict)


def winnow(hashes: np.ndarray, text_of: np.ndarray, gram: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of word hashes; every run of ``run`` words has one or more."""
    values = T.gram_hashes(hashes, gram)
    if not len(values):
        return np.zeros(0, np.int64), values
    values[text_of[: len(values)] != text_of[gram - 1 :]] = _NEVER
    width = run - gram + 1
    least = T.window_minima(values, width)
    around = np.zeros(len(least) + 2 * (width - 1), dtype=np.uint64)
    around[width - 1 : width - 1 + len(least)] = least
    kept = np.flatnonzero((~T.window_minima(~around, width) == values) & (values != _NEVER)) if len(least) else np.zeros(0, np.int64)
    return kept, values[kept]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = T.joined(texts)
    data = T.LOWER[data]
    starts, ends, cuts = T.word_bounds(data, bounds)
    return data, starts, ends, cuts, T.span_hashes(data, starts, ends)


def index_items(rows: list[tuple[str | None, str | None]], window: int, gram: int) -> ItemBlock:
    """Fingerprints of (item_id, text) rows; an item shorter than the window has to occur whole."""
    data, starts, ends, cuts, hashes = _words(pa.array([text for _, text in rows], pa.large_string()))
    block, parts = ItemBlock(), {}
    for (item_id, _), a, b in zip(rows, cuts[:-1], cuts[1:]):
        if a == b:
            continue
        run = min(window, int(b - a))
        at, found = winnow(hashes[a:b], np.zeros(b - a, np.int64), min(gram, run), run)
        parts.setdefault(run, []).append((found, np.full(len(at), len(block.ids)), at))
        block.ids.append(item_id)
        block.words.append([data[s:e].tobytes() for s, e in zip(starts[a:b], ends[a:b])])
    for run, found in parts.items():
        values, items, at = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(values, kind="stable")
        block.by_run[run] = Fingerprints(min(gram, run), values[order], items[order], at[order])
    return block


def item_blocks(benchmark: DataFrame, window: int, gram: int, block_bytes: int) -> Iterator[ItemBlock]:
    """The benchmark in blocks whose texts hold about ``block_bytes`` characters at most."""
    rows, held = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if rows and held + len(text or "") > block_bytes:
            yield index_items(rows, window, gram)
            rows, held = [], 0
        rows.append((item_id, text))
        held += len(text or "")
    yield index_items(rows, window, gram)


def _extended(doc: list[bytes], at: int, item: list[bytes], item_at: int) -> tuple[int, int]:
    start, item_start = at, item_at
    while start and item_start and doc[start - 1] == item[item_start - 1]:
        start, item_start = start - 1, item_start - 1
    end, item_end = at, item_at
    while end < len(doc) and item_end < len(item) and doc[end] == item[item_end]:
        end, item_end = end + 1, item_end + 1
    return start, end


def _overlaps(texts: pa.Array, block: ItemBlock) -> tuple[np.ndarray, dict[int, list[tuple[str | None, int, int]]]]:
    """Words of each text, and for texts that share runs with the block their (item_id, start, end) in words."""
    data, starts, ends, cuts, hashes = _words(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(cuts))
    found: dict[int, list] = {}
    words: dict[int, list[bytes]] = {}
    for run, prints in block.by_run.items():
        at, values = winnow(hashes, text_of, prints.gram, run)
        low, high = np.searchsorted(prints.hashes, values), np.searchsorted(prints.hashes, values, side="right")
        reached: dict[tuple[int, int, int], int] = {}  # by text, item and diagonal
        for i in np.flatnonzero(high > low):
            row = int(text_of[at[i]])
            first = int(cuts[row])
            if row not in words:
                words[row] = [data[s:e].tobytes() for s, e in zip(starts[first : cuts[row + 1]], ends[first : cuts[row + 1]])]
            here = int(at[i]) - first
            for item, item_at in zip(prints.items[low[i] : high[i]].tolist(), prints.positions[low[i] : high[i]].tolist()):
                key = (row, item, here - item_at)
                if here < reached.get(key, 0):
                    continue
                start, end = _extended(words[row], here, block.words[item], item_at)
                reached[key] = end
                if end - start >= run:
                    found.setdefault(row, []).append((block.ids[item], start, end))
    return np.diff(cuts), found


def _covered(spans: Iterable[tuple[str | None, int, int]]) -> int:
    total = reach = 0
    for start, end in sorted((s, e) for _, s, e in spans):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, *, keep: list[str] | None = None, window: int = 13, gram: int = 5, block_bytes: int = 16 << 20
) -> DataFrame:
    """Word runs that documents share with benchmark items.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. Returns the columns
    ``keep`` of ``documents`` (all by default) for every row, with ``n_words``, ``n_hit`` (words inside
    any shared run) and ``overlaps`` (item, first word, word after the last); these three replace columns
    of the same names. An item of fewer words than ``window`` has to occur whole. Null and empty texts
    have no words; items without words never occur; repeated rows each get their own result; with an
    empty benchmark nothing is hit. ``benchmark`` has the columns ``item_id`` and ``text``.
    """
    added = [x.split()[0] for x in ADDED.split(", ")[:2]] + ["overlaps"]
    kept = [c for c in (documents.columns if keep is None else keep) if c not in added]
    carried = documents.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("__text"))
    names, marked = kept, carried.withColumn("overlaps", F.expr("cast(null as array<struct<item_id: string, start: int, end: int>>)"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema.fields)
    for number, block in enumerate(item_blocks(benchmark, window, gram, block_bytes)):
        if number:  # one block in memory at a time
            marked = checkpointed(marked.drop("n_words", "n_hit"))
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def mark(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows in T.slices(batches, "__text"):
                n_words, found = _overlaps(rows.column("__text"), shared.value)
                before = rows.column("overlaps").to_pylist()
                spans = [[*((x["item_id"], x["start"], x["end"]) for x in old or ()), *found.get(i, ())] for i, old in enumerate(before)]
                kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(c) for c in [*names, "__text"]),
                        pa.array(n_words, pa.int64()),
                        pa.array([_covered(x) for x in spans], pa.int64()),
                        pa.array([[{"item_id": i, "start": s, "end": e} for i, s, e in x] for x in spans], kind),
                    ],
                    [*names, "__text", "n_words", "n_hit", "overlaps"],
                )

        marked = marked.mapInArrow(mark, f"{schema}, {ADDED}")
    return marked.drop("__text")


def is_contaminated() -> F.Column:
    """A document of which a twentieth or more of the words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its benchmark overlap: words, words hit, items found and the verdict."""
    found = find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.filter(F.col("overlaps.item_id"), lambda x: x.isNotNull())))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "overlaps",
    )
