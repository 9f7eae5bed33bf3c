"""Personal data in whole texts: pattern rules first, then boosted trees over a wider set of candidates.

Every kind has a strict pattern whose matches always count. Looser generators also propose spans
that the strict patterns miss, such as phone numbers without a country prefix. A gradient-boosted
classifier learns from a bounded sample of candidates, confirmed where a strict match overlaps them,
by their format (digits, groups, separators) and context (what stands before and after), never by the
strict patterns themselves. A candidate joins the result if it scores as high as all but
``MISSED`` of the confirmed held-out candidates of its generator, and 0.5 at least.

Only DataFrame functions and Spark ML run here. Patterns use possessive runs and look back one
character, so a long run of letters or digits is read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.documents import row_key, stored, table

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns. \G lets a match begin where the previous one ended.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser patterns that propose candidates.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]+)*",
    "number": r"(?<![A-Za-z0-9.+-])[+(]?[0-9][\x20().0-9-]{5,40}[0-9](?![A-Za-z0-9])",
}
FEATURES = ["digits", "length", "spaces", "dashes", "dots", "brackets", "groups", "longest", "check_digit", "after_word", "after_mark", "before_mark"]
#: Candidates of each generator that the classifier may learn from.
SAMPLE = 20_000
#: Share of confirmed held-out candidates that may score below the threshold.
MISSED = 0.1
#: Characters of context on either side of a candidate.
CONTEXT = 12


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: an array of (start, end, value) in code points, end exclusive."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    nothing = F.lit([]).cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.length(item["value"])
        span = F.struct(start.alias("start"), end.alias("end"), item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    folded = F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step)
    return F.when(F.regexp_like(text, F.lit(pattern)), folded["spans"]).otherwise(nothing)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    figures = F.transform(F.regexp_extract_all(F.reverse(number), F.lit("[0-9]"), F.lit(0)), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(figures, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The checks a strict match must pass besides its pattern."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_like(part, F.lit(r"^0*(?:[0-9]|[1-9][0-9]|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")))
    if kind == "card":
        return luhn(digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """Matches of a strict pattern that pass its checks; a cheap test skips texts without its marks."""
    needed = F.contains(text, F.lit({"email": "@", "phone": "+"}.get(kind, "")))
    return F.when(needed, F.filter(matches(text, STRICT[kind]), lambda s: valid(kind, s["value"]))).otherwise(F.lit([]).cast("array<struct<start:int,end:int,value:string>>"))


def scan(docs: DataFrame) -> DataFrame:
    """One pass over the texts (``key``, ``text``): strict spans by kind, and ``candidates`` with their context."""
    text = F.coalesce("text", F.lit(""))

    def in_context(maker: str) -> Column:
        return F.transform(matches(text, LOOSE[maker]), lambda s: F.struct(
            F.lit(maker).alias("maker"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.substring(text, F.greatest(s["start"] + 1 - CONTEXT, F.lit(1)), F.least(s["start"], F.lit(CONTEXT))).alias("before"),
            F.substring(text, s["end"] + 1, F.lit(CONTEXT)).alias("after")))

    loose = [in_context(maker) for maker in LOOSE]
    return docs.select("key", *(strict_spans(text, kind).alias(kind) for kind in KINDS), F.concat(*loose).alias("candidates"))


def described(found: DataFrame) -> DataFrame:
    """Candidates one per row with their features and whether a strict span overlaps them (``label``)."""
    strict = F.concat(*KINDS)
    rows = found.select("key", strict.alias("strict"), F.explode("candidates").alias("c")).select("key", "strict", "c.*")
    value = F.col("value")
    parts = F.transform(F.split(value, "[^0-9]+"), F.length)

    def count(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)).cast("double")

    overlaps = F.exists("strict", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    return rows.select(
        "key", "maker", "start", "end", overlaps.cast("double").alias("label"),
        F.length(digits(value)).cast("double").alias("digits"), F.length(value).cast("double").alias("length"),
        count(r"\x20").alias("spaces"), count("-").alias("dashes"), count(r"\.").alias("dots"), count(r"[()\[\]]").alias("brackets"),
        F.size(F.filter(parts, lambda n: n > 0)).cast("double").alias("groups"), F.array_max(parts).cast("double").alias("longest"),
        luhn(digits(value)).cast("double").alias("check_digit"),
        F.regexp_like("before", F.lit(r"\p{L}\x20?$")).cast("double").alias("after_word"),
        F.regexp_like("before", F.lit(r"[:=#]\x20?$")).cast("double").alias("after_mark"),
        F.regexp_like("after", F.lit(r"^[.,;:)]")).cast("double").alias("before_mark"),
    )


def chosen(candidates: DataFrame, sample: int = SAMPLE, missed: float = MISSED) -> DataFrame:
    """Candidates outside strict spans that the boosted trees take for personal data.

    Each generator has a sample of its own to learn from, so a frequent one does not crowd out a rare
    one. Thresholds come from all held-out candidates.
    """
    draw = F.xxhash64("key", "start", "maker")
    held_out = F.pmod(F.xxhash64("start", "key"), F.lit(4)) == 0
    samples = [candidates.where((F.col("maker") == maker) & ~held_out).orderBy(draw).limit(sample) for maker in LOOSE]
    learn = stored(reduce(DataFrame.unionByName, samples), "sample")
    none = candidates.where("label = 0").select("key", "maker", "start", "end", "digits")
    if learn.agg(F.count_distinct("label")).first()[0] < 2:
        return none.limit(0)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=7).fit(vector.transform(learn))

    def scored(rows: DataFrame) -> DataFrame:
        return trees.transform(vector.transform(rows)).withColumn("score", vector_to_array("probability")[1])

    least = scored(candidates.where(held_out & (F.col("label") == 1))).groupBy("maker").agg(F.percentile_approx("score", missed).alias("least"))
    ranked = scored(candidates.where("label = 0")).join(F.broadcast(least), "maker", "left")
    return ranked.where("score >= greatest(coalesce(least, 0.5), 0.5)").select(none.columns)


def find(docs: DataFrame) -> DataFrame:
    """All spans by document: ``key``, one array of strict spans for each kind, and ``added`` (kind, start, end).

    ``docs`` has ``key`` (see ``row_key``) and ``text``; a null text has no spans.
    """
    found = stored(scan(docs), "personal-data")
    kind = F.when(F.col("maker") == "email", "email").when(F.col("digits") >= 16, "card").otherwise("phone")
    added = chosen(described(found)).select("key", F.struct(kind.alias("kind"), "start", "end").alias("span"))
    added = added.groupBy("key").agg(F.sort_array(F.collect_set("span")).alias("added"))
    return found.drop("candidates").join(added, "key", "left")


def listed(kind: Column | str, spans: Column) -> Column:
    """Spans as strings kind:start:end."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.transform(spans, lambda s: F.concat_ws(":", kind, s["start"], s["end"]))


def spans_of(kind: str) -> Column:
    """Strict and added spans of a kind in the result of ``find``, by start."""
    added = F.filter(F.coalesce("added", F.lit([]).cast("array<struct<kind:string,start:int,end:int>>")), lambda a: a["kind"] == kind)
    return F.array_sort(F.concat(*(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for spans in (F.col(kind), added))))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in <phone>; spans that overlap count as the first.

    All rows and columns stay; null texts stay null.
    """
    named = F.sort_array(F.concat(*(named_spans(kind) for kind in KINDS)))
    found = find(docs.select(row_key().alias("key"), "text").where("text is not null")).select("key", named.alias("found")).where("size(found) > 0").dropDuplicates(["key"])
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), row_key().alias("key"))
    text = F.col("row.text")

    def cut(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(new, F.concat(state["text"], piece)).otherwise(state["text"]).alias("text"))

    folded = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), cut, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
    changed = F.when(F.col("found").isNull(), text).otherwise(folded)
    return rows.join(found, "key", "left").select(*(changed.alias("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns))


def named_spans(kind: str) -> Column:
    return F.transform(spans_of(kind), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers.

    Columns: doc_id, a count of strict spans for each kind, base_sha256 (hash of the strict spans as
    kind:start:end, comma-joined) and spans (strict and added ones, joined likewise). Offsets are
    code points. Null and empty texts have no spans; repeated rows give a row each.
    """
    docs = table(spark, tables_dir, "documents").select(row_key().alias("key"), "text")
    strict = F.concat(*(listed(kind, F.col(kind)) for kind in KINDS))
    every = F.concat(*(listed(kind, spans_of(kind)) for kind in KINDS))
    return find(docs).select(
        "key.doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(strict, ","), 256).alias("base_sha256"), F.array_join(every, ",").alias("spans"),
    )
