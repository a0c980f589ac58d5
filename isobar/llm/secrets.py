"""Secrets in texts, judged by how many owners a candidate has across the corpus.

Three patterns find assignments, access keys and long hexadecimal runs.  Beside
them, every long run that mixes upper case, lower case and digits is a candidate.
The hash of each (of an assignment, the assigned value) is counted over the
distinct repositories and owners that hold it, in whatever form: an
example that was copied widely is harmless, one that only its owner has looks live,
however many of their repositories hold it.
All of it runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.documents import written
from isobar.sources.tables import read_table

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
MIXED_RUN = r"[A-Za-z0-9+/_=-]{20,}"

SPAN = "struct<kind: string, start: int, end: int, code: long>"


def pattern_spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 1) -> Column:
    """Where a pattern matches: an array of (kind, start, end, hash) in code points, ``end`` exclusive.

    Matches whose ``group`` has fewer than ``least`` characters are left out.
    The gaps between matches, whose lengths add up to the positions, come from
    splitting the text at the same pattern.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("core"))
    none = F.array().cast(f"array<{SPAN}>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(F.coalesce(part["hit"], F.lit("")))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        F.xxhash64(part["core"]).alias("code"))
        keep = part["hit"].isNotNull() & (F.length(part["core"]) >= least)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def secret_spans(docs: DataFrame, max_owners: int = 2) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``, and ``source``, which names ``owner/repository``).

    Returns ``doc_id``, ``text_key`` (a hash of the id and the text), ``base``
    (spans of the three patterns), ``live`` (those of ``base`` that look live)
    and ``owned`` (further candidates that look live).  A candidate looks live
    when one owner holds it, or up to ``max_owners`` owners in no more than as
    many repositories.  Spans are sorted by start.  A missing text is empty; rows without a source count as one owner.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(pattern_spans(text, ASSIGNMENT, "assign", 2, 6), pattern_spans(text, ACCESS_KEY, "access"),
                    pattern_spans(text, HEX_RUN, "hex"))
    more = F.filter(pattern_spans(text, MIXED_RUN, "owned"), lambda s: _mixed(F.substring(text, s["start"] + 1, s["end"] - s["start"])))
    found = written(docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("text_key"),
                                base.alias("base"), more.alias("more")), "secret-spans")
    apart = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    candidates = found.select("text_key", "source", F.explode(F.concat("base", apart)).alias("span"))
    owner = F.coalesce(F.substring_index("source", "/", 1), F.lit(""))
    spread = (candidates.select(F.col("span.code").alias("code"), owner.alias("owner"),
                                F.coalesce("source", F.lit("")).alias("repository")).distinct()
              .groupBy("code", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("code").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    few = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_owners)
    live = spread.where((F.col("owners") == 1) | few).select("code")
    judged = (candidates.withColumn("code", F.col("span.code")).join(live, "code", "left_semi")
              .groupBy("text_key").agg(F.collect_set("span").alias("spans")))
    order = {"assign": 0, "access": 1, "hex": 2, "owned": 3}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    by_start = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s.alias("span")))), lambda s: s["span"])
    spans = F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))
    return found.join(judged, "text_key", "left").select(
        "doc_id", "text_key", by_start("base").alias("base"),
        by_start(F.filter(spans, lambda s: s["kind"] != "owned")).alias("live"),
        by_start(F.filter(spans, lambda s: s["kind"] == "owned")).alias("owned"))


def _mixed(run: Column) -> Column:
    return run.rlike("[A-Z]") & run.rlike("[a-z]") & run.rlike("[0-9]")


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` that looks live replaced by ``mask``.

    Copied examples, all other columns and all rows stay as they are.
    """
    spans = (secret_spans(docs).withColumn("_spans", F.array_sort(F.transform(
        F.concat("live", "owned"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))))
        .where(F.size("_spans") > 0).select(F.col("text_key").alias("_key"), "_spans").dropDuplicates(["_key"]))
    text = F.col("text")

    def add(state: Column, span: Column) -> Column:
        # A span that begins inside the one before it only makes that one longer.
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = (span["start"] >= state["at"]) | (state["at"] == 0)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(
            state["parts"], F.array(gap, F.lit(mask)))).otherwise(state["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate("_spans", start, add, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return (docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(spans, "_key", "left")
            .withColumn("text", F.when(F.col("_spans").isNotNull(), masked).otherwise(text)).select(*docs.columns))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans as text, and those of the three patterns that look live."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    both = F.array_sort(F.transform(F.concat("base", "owned"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "owned"))), s["kind"]),
        s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(named("base"), 256).alias("base_sha256"),
                        named(both).alias("spans"), named("live").alias("live_spans"))
