"""Token counts that follow edits: only the text around an edit is encoded again.

A text is split by the tokenizer's pattern into pre-tokens, which are encoded one by one. Runs of
pre-tokens are the leaves of a segment tree that sums characters and tokens. An edit finds its leaf
by characters, re-splits the text from a few pre-tokens before it until the split meets an old leaf
boundary again, and updates the sums above the leaves in between.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.personal_data import find_personal_data
from clickweave.llm.tables import map_texts, read_table

#: How the byte-level vocabularies split text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in a leaf, and how many before an edit are looked at again.
LEAF, CONTEXT = 64, 4
_LEAVES = "n_tokens bigint, leaves array<struct<chars: int, tokens: int>>"


class TokenCounter:
    """Counts tokens of pre-tokens by one vocabulary; frequent ones are remembered."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN, remembered: int = 500_000):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})
        self.pattern, self._known, self._remembered = regex.compile(pattern), {}, remembered

    def count(self, pieces: Iterable[str]) -> int:
        known, total = self._known, 0
        for piece in pieces:
            tokens = known.get(piece)
            if tokens is None:
                if len(known) >= self._remembered:
                    known.clear()
                tokens = known[piece] = len(self._encoding.encode_ordinary(piece))
            total += tokens
        return total

    def leaves(self, text: str) -> list[tuple[int, int]]:
        """Characters and tokens of each run of LEAF pre-tokens."""
        pieces = self.pattern.findall(text)
        runs = (pieces[i : i + LEAF] for i in range(0, len(pieces), LEAF))
        return [(sum(map(len, run)), self.count(run)) for run in runs]


class TokenTree:
    """A text and the segment tree of its leaves; ``encoded`` counts the characters that edits had encoded again."""

    def __init__(self, text: str, leaves: list[tuple[int, int]], counter: TokenCounter):
        self.text, self.counter, self.encoded = text, counter, 0
        self.size = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = [(0, 0)] * self.size + list(leaves) + [(0, 0)] * (self.size - len(leaves))
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node : 2 * node + 2]
        self.sums[node] = (a + c, b + d)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaves(self) -> list[tuple[int, int]]:
        return [leaf for leaf in self.sums[self.size :] if leaf[0]]

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.size + leaf
        self.sums[node] = (chars, tokens)
        while node > 1:
            node //= 2
            self._add_up(node)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.sums[node][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.size, start

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Puts ``replacement`` in place of the characters from ``start`` to ``end``."""
        old = len(self.text)
        first, begin = self._leaf_at(max(0, min(start, old - 1)))
        while begin and len(self.counter.pattern.findall(self.text, begin, start)) < CONTEXT:
            first, begin = self._leaf_at(begin - 1)
        self.text = self.text[:start] + replacement + self.text[end:]
        shift = len(self.text) - old
        last, boundary = first, begin + self.sums[self.size + first][0]
        pieces, reached = [], begin
        for match in self.counter.pattern.finditer(self.text, begin):
            pieces.append(match[0])
            reached = match.end()
            while last + 1 < self.size and (boundary < end or boundary + shift < reached):
                last += 1
                boundary += self.sums[self.size + last][0]
            if boundary >= end and boundary + shift == reached:
                break
        else:
            last = self.size - 1
        self.encoded += reached - begin
        self._set(first, reached - begin, self.counter.count(pieces))
        for leaf in range(first + 1, last + 1):
            if self.sums[self.size + leaf] != (0, 0):
                self._set(leaf, 0, 0)


_counters: dict[bytes, TokenCounter] = {}


def _counter(ranks: bytes) -> TokenCounter:
    """One counter for each Python worker and vocabulary."""
    if ranks not in _counters:
        _counters[ranks] = TokenCounter(ranks)
    return _counters[ranks]


def count_tokens(documents: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_tokens`` and ``leaves``, from which later edits go on, to the columns ``keep`` (all by default).

    ``vocabulary`` is the path of a .tiktoken rank file on Spark's driver, which sends it to the executors. Null
    and empty texts have no tokens. Columns of the added names are replaced.
    """
    with open(vocabulary, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def counted(texts: pa.Array) -> list[list]:
        found = [_counter(shared.value).leaves(text or "") for text in texts.to_pylist()]
        return [[sum(tokens for _, tokens in leaves) for leaves in found], [[{"chars": c, "tokens": t} for c, t in leaves] for leaves in found]]

    return map_texts(documents, keep, _LEAVES, counted)


def apply_edits(counted: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Texts after their edits, counted without encoding the rest again.

    ``counted`` has ``text`` and ``leaves`` of count_tokens, and ``edits``: an array of (start, end,
    replacement) in characters of the old text. Of edits that overlap, the earlier one ends where the next
    starts. Returns the columns ``keep`` with the new ``text``, ``n_tokens`` and ``leaves``, and ``n_encoded``,
    the characters encoded again. Null edits change nothing; a null text becomes an empty one.
    """
    with open(vocabulary, "rb") as file:
        shared = counted.sparkSession.sparkContext.broadcast(file.read())

    def edited(rows: pa.Array) -> list[list]:
        new = []
        for row in rows.to_pylist():
            tree = TokenTree(row["text"] or "", [(x["chars"], x["tokens"]) for x in row["leaves"] or ()], _counter(shared.value))
            limit = len(tree.text)
            for edit in sorted(row["edits"] or (), key=lambda x: (x["start"], x["end"]), reverse=True):
                start = min(edit["start"], limit)
                tree.edit(start, min(max(edit["end"], start), limit), edit["replacement"] or "")
                limit = start
            new.append((tree.text, tree.tokens, [{"chars": c, "tokens": t} for c, t in tree.leaves()], tree.encoded))
        return list(zip(*new))

    whole = counted.withColumn("text", F.struct("text", "leaves", "edits"))
    return map_texts(whole, keep, f"text string, {_LEAVES}, n_encoded bigint", edited)


def counted_after_masking(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document before and after its personal data is replaced by the name of its kind."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(find_personal_data(documents), vocabulary).withColumnRenamed("n_tokens", "n_before")
    mask = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.concat(F.lit("<"), x["kind"], F.lit(">")).alias("replacement"))
    masked = apply_edits(counted.withColumn("edits", F.transform("spans", mask)), vocabulary, ["doc_id", "n_before", "edits"])
    return masked.select("doc_id", F.col("n_before").alias("n_tokens"), F.size("edits").cast("long").alias("n_edits"), F.col("n_tokens").alias("n_tokens_masked"), "n_encoded")
