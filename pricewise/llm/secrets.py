"""Search for credentials in documents, told apart by who owns their copies.

Candidates are found by pattern: assignments to a password-like name, access key
ids, long hexadecimal runs, and bare tokens that mix digits, capitals and small
letters.  The hash of each candidate's value is then looked up over the whole
corpus: a value under several owners is a copied example, one under a single
owner looks live, however many documents or copies of them hold it.  Bare tokens
are reported only if they look live.  All of it is DataFrame expressions.

Defined cases: a null text is empty; a null owner counts as one owner; repeated
rows are reported each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
BARE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}"
KINDS = ("assign", "access", "hex", "bare")


def _spans(text: Column, pattern: str, kind: str, value: Callable[[Column], Column], least: int) -> Column:
    """Spans of leftmost matches whose value has ``least`` characters: start, order of kind, kind, end, value's key."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(F.split(text, pattern), 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:binary>>")

    def add(state: Column, pair: Column) -> Column:
        start, found = state["at"] + pair["gap"], value(pair["match"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.unhex(F.md5(found)).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(found) >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])).otherwise(empty)


def candidates(text: Column) -> tuple[Column, Column]:
    """The spans of the three patterned kinds, and those of bare tokens."""
    whole = lambda match: match
    known = F.concat(_spans(text, ASSIGN, "assign", lambda m: F.regexp_extract(m, ASSIGN, 2), 6),
                     _spans(text, ACCESS, "access", whole, 20),
                     _spans(text, HEX, "hex", whole, 24))
    return known, _spans(text, BARE, "bare", whole, 24)


def owned_secrets(documents: DataFrame, keep: list[str], owner: str = "source", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and ``spans``, an array in order of start.

    Each span has ``start``, ``end`` (code points, end exclusive), ``kind`` and
    ``live``: whether its value looks live.
    """
    names = [f"kept_{i}" for i in range(len(keep))]
    known, bare = candidates(F.col("text"))
    rows = saved(documents.select(*[documents[c].alias(n) for c, n in zip(keep, names)],
                                  F.coalesce(documents[owner].cast("string"), F.lit("")).alias("owner"),
                                  F.coalesce(documents[text], F.lit("")).alias("text"))
                 .select(*names, "owner", known.alias("known"), bare.alias("bare"))
                 .select(*names, "owner", F.concat("known", F.filter("bare", lambda b: ~F.exists(
                     "known", lambda k: (k["start"] < b["end"]) & (b["start"] < k["end"])))).alias("found"))
                 .withColumn("row", F.monotonically_increasing_id()), "secrets")
    spans = rows.select("row", "owner", F.explode("found").alias("span"))
    owners = (spans.select(F.col("span.value").alias("value"), "owner").distinct()
              .groupBy("value").agg((F.count(F.lit(1)) == 1).alias("live")))
    judged = (spans.withColumn("value", F.col("span.value")).join(owners, "value")
              .where("span.kind <> 'bare' OR live").groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("span.start", "span.rank", "span.kind", "span.end",
                                                        "live"))).alias("spans")))
    empty = F.array().cast(judged.schema["spans"].dataType)
    return (rows.join(judged, "row", "left")
            .select(*[F.col(n).alias(c) for c, n in zip(keep, names)], F.coalesce("spans", empty).alias("spans")))
