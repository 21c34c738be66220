"""Quality rules for documents, tried in the order that rejects most for the least work.

Each rule is a condition on a document's text or on measures of it; a document is kept if no rule rejects
it. On a sample, every rule is timed and its rejections are counted. The rules then form one CASE
expression in order of rejections per second, so most rejected documents never reach the costly rules.
The order changes the work, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.tables import checkpointed, earliest, let, read_table

_BLANK = r"[\x20\x09-\x0D]+"
#: Documents on which rules are timed.
SAMPLE_ROWS = 400


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from an array of words."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i)["h"] == x["h"], F.lit(False))
        found = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return let(F.sort_array(F.transform(found, lambda x: x["i"])), covered)

    def windows(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(F.sort_array(placed), repeated))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(hashes, windows))


def with_measures(documents: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, replacing columns of those names.

    Words are runs of anything but ASCII white space. A repeated line has a word and equals an earlier
    line. Null and empty texts measure 0 throughout.
    """
    text = F.coalesce("text", F.lit(""))
    measured = let(
        F.filter(F.split(text, _BLANK), lambda w: w != ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.withColumn("__measured", measured).withColumns(
        {
            "n_words": F.col("__measured.n_words"),
            "word_chars": F.col("__measured.word_chars"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": F.col("__measured.n_repeat_words"),
        }
    ).drop("__measured")


def default_rules() -> dict[str, Column]:
    """Conditions that reject a measured document, by name."""
    text = F.coalesce("text", F.lit(""))
    capitals, letters = F.regexp_count(text, F.lit(r"\p{Lu}")), F.regexp_count(text, F.lit(r"\p{L}"))
    return {
        "too_short": F.col("n_words") < 50,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "repeated_lines": F.col("n_dup_lines") * 10 > 3 * F.size(F.split(text, "\n")),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
        "shouting": capitals * 10 > letters * 4,
        "few_letters": letters * 2 < F.col("word_chars"),
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on a sample, the most effective first."""

    def timed(condition: Column) -> tuple[float, int]:
        runs = []
        for _ in range(2):  # the first run compiles
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(condition)).first()[0]
            runs.append(time.perf_counter() - start)
        return min(runs), rejected

    idle, _ = timed(F.lit(False))
    effect = {}
    for name, condition in rules.items():
        seconds, rejected = timed(condition)
        effect[name] = rejected / max(seconds - idle, 1e-4)
    return sorted(rules, key=lambda name: -effect[name])


def apply_rules(documents: DataFrame, rules: dict[str, Column], order: list[str]) -> DataFrame:
    """Adds ``kept`` (replacing a column of that name): whether no rule rejects the row; an undecided rule doesn't."""
    rejected = F
    for name in order:
        rejected = rejected.when(rules[name], False)
    return documents.withColumn("kept", rejected.otherwise(True) if order else F.lit(True))


def sampled(documents: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 5) -> DataFrame:
    """A fixed number of random rows, the same on every run: those of the least hashes. Only hashes are sorted."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    places = checkpointed(documents.select((place / F.lit(2.0**63)).alias("place")))
    last = earliest(places, "place", rows, places.count()).agg(F.max("place")).first()[0]
    return checkpointed(documents.where(place / F.lit(2.0**63) <= F.lit(last).cast("double")).limit(rows))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its measures, whether it fails the base rules, and whether all rules keep it."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = default_rules()
    order = order_rules(checkpointed(with_measures(sampled(documents))), rules)
    judged = apply_rules(with_measures(documents), rules, order)
    failed = rules["too_short"] | rules["repetitive"]
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "kept")
