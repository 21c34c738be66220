"""Which pages to leave out by their address: listed hosts and paths first, then combinations of words learned from labels.

Frequent word combinations of labelled addresses are mined by FP-growth. Those that mostly stand for bad
pages become rules, filed in an inverted index under their rarest word. An address looks up its own words
there, and a rule found that way applies if the address holds all of its words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.tables import checkpointed, read_table, staged

#: Hosts and path beginnings with a fixed verdict; a host stands for its subdomains too.
LISTED = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Bad pages that a learned rule stands on, as a share of all labelled ones and as a number, and its least share of bad pages.
SUPPORT, PAGES, CONFIDENCE = 0.002, 10, 0.8
_BAD = "bad page"


def with_address(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path``; both are empty for null and for text without ``://``."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda i: F.coalesce(F.regexp_extract("url", r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), capitals, capitals.lower()), "path": part(2)})


def listed_rule(listed: dict[str, str]) -> Column:
    """The longest listed rule that fits ``host`` and ``path``, or null."""
    rule = F.lit(None).cast("string")
    for name in sorted(listed, key=len):
        host, slash, path = name.partition("/")
        fits = (F.col("host") == host) | F.endswith("host", F.lit("." + host))
        rule = F.when(fits & F.startswith("path", F.lit(slash + path)), name).otherwise(rule)
    return rule


def words() -> Column:
    """The distinct words of an address: those of the host marked with a dot, and those after it."""
    cut = lambda text: F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rest = F.regexp_extract("url", r"(?s)\A.*?://[^/?#]*(.*)", 1)
    return F.array_distinct(F.concat(F.transform(cut(F.col("host")), lambda w: F.concat(w, F.lit("."))), cut(rest)))


def _bundled(labelled: DataFrame, least: int) -> DataFrame:
    """``word``, its ``pages`` and the ``item`` that stands for it, for words of ``least`` labelled pages or more.

    Words that always occur together are one item. A long address that is often repeated would otherwise
    have a frequent combination for every subset of its words.
    """
    counted = labelled.select("page", F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page")).alias("places"), F.sum(F.xxhash64(F.lit(1), "page").cast("decimal(38,0)")).alias("sum"))
    counted = checkpointed(counted.where(F.col("pages") >= least))
    together = ["pages", "places", "sum"]
    items = counted.groupBy(*together).agg(F.min("word").alias("item"))
    return checkpointed(counted.join(items, together).select("word", "pages", "item"))


def learn_rules(pages: DataFrame, labels: DataFrame, support: float = SUPPORT, least: int = PAGES, confidence: float = CONFIDENCE) -> DataFrame:
    """``words`` that together mark bad pages, the share of bad ones as ``confidence``, and the rarest word as ``key``.

    A page is bad if its label (``doc_id`` names the page) has ``quality`` 0 or ``toxic`` 1. Rows equal in page and
    address count once. Without enough labelled pages there are no rules. As rules need a share of all labelled
    pages, their number depends on how varied addresses are, not on how many there are.
    """
    bad = labels.groupBy(F.col("doc_id").alias("page_id")).agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.join(bad.where("bad is not null"), "page_id").select(F.xxhash64("page_id", "url").alias("page"), "bad", words().alias("words"))
    labelled = checkpointed(labelled.distinct())
    number = labelled.count()
    least = max(least, int(support * number))
    bundled = _bundled(labelled, least)
    items = labelled.select("page", F.explode("words").alias("word")).join(bundled, "word").groupBy("page").agg(F.collect_set("item").alias("items"))
    marked = labelled.join(items, "page").select(F.when(F.col("bad"), F.array_append("items", F.lit(_BAD))).otherwise(F.col("items")).alias("items"))
    mined = FPGrowth(minSupport=min(1.0, least / max(1, number)), minConfidence=confidence).fit(marked)
    rules = mined.associationRules.where(F.col("consequent") == F.array(F.lit(_BAD)))
    rules = checkpointed(rules.select(F.xxhash64("antecedent").alias("rule"), "antecedent", "confidence"))
    spelled = rules.select("rule", "confidence", F.explode("antecedent").alias("item")).join(bundled, "item")
    return staged(spelled.groupBy("rule", "confidence").agg(F.collect_set("word").alias("words"), F.min_by("word", F.struct("pages", "word")).alias("key")).drop("rule"))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` and ``matched``, the words of the surest rule that it meets, for addresses that meet one."""
    own = with_address(pages.select("url").distinct()).select("url", words().alias("own"))
    found = own.select("url", "own", F.explode("own").alias("key")).join(rules, "key")
    found = found.where(F.size(F.array_except("words", "own")) == 0)
    return staged(found.groupBy("url").agg(F.max_by("words", F.struct("confidence", "words")).alias("matched")))


def judge(pages: DataFrame, labels: DataFrame, listed: dict[str, str] | None = None) -> DataFrame:
    """Adds ``host``, ``path``, the listed ``rule`` that decides, ``matched`` words and the ``verdict`` to pages.

    The longest listed rule that fits decides. Where none does, a page is blocked if its address meets a
    learned rule, and allowed otherwise, as are pages without an address. Columns of the added names are
    replaced. Repeated rows stay, and an empty table gives an empty one.
    """
    added = ["host", "path", "rule", "matched", "verdict"]
    listed = LISTED if listed is None else listed
    pages = with_address(pages.drop(*added))
    matched = match_rules(pages, learn_rules(pages, labels))
    judged = pages.join(matched, "url", "left").withColumn("rule", listed_rule(listed))
    fixed = reduce(lambda verdict, name: verdict.when(F.col("rule") == name, listed[name]), listed, F)
    method = F.when(F.col("matched").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("verdict", fixed.otherwise(method) if listed else method)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page, with the listed rule or the learned words behind it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = judge(pages, read_table(spark, tables_dir, "labels"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "matched")
