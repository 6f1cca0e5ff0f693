"""Personal data in texts: fixed formats, and identifiers learned from their context.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their format.
They are the seeds of a bootstrap: the word before an entity is a lexical pattern. A pattern is trusted as far
as the words that follow it, over all documents, are known entities; an identifier-like word
that follows trusted patterns becomes a known entity in turn, which may bring further patterns. Once no new
pattern appears, whatever identifier-like word follows a trusted pattern is personal data too, whatever its format.

Everything is column expressions and joins, so the work stays in the JVM.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.quality import BLANKS, words
from recordflow.llm.tables import store, texts_of

# The order of kinds in results; "id" holds what the patterns discover.
KINDS = ("email", "ip", "card", "phone", "id")
# Possessive quantifiers and look-behinds keep the search linear in long runs; they don't change what matches.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "id": r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+",
}
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)"
# Characters before an entity in which its last word is looked for first.
NEARBY = 80


def _last_word(text: Column) -> Column:
    """The last word in lower case. Mostly the end of the text shows it whole, which saves splitting the rest."""
    end = F.substring(text, -NEARBY, NEARBY)
    enough = (F.length(text) <= NEARBY) | (F.size(words(end)) > 1)
    return F.lower(F.try_element_at(words(F.when(enough, end).otherwise(text)), F.lit(-1)))


def _found(kind: str) -> Column:
    """Each match with the length of the text since the match before it, and the word before it."""
    text, pattern = F.col("text"), FORMATS[kind]
    entries = F.zip_with(
        F.regexp_extract_all("text", F.lit(pattern), 0),
        F.split(text, pattern, -1),
        lambda value, gap: F.when(
            value.isNotNull(),
            F.struct(value.alias("value"), F.length(gap).alias("gap"), _last_word(gap).alias("before")),
        ),
    )
    possible = text.contains("@") if kind == "email" else text.rlike("[0-9]")
    if kind == "id":
        possible = possible | text.contains("@")
    return F.struct(F.lit(kind).alias("kind"), F.when(possible, F.filter(entries, lambda x: x.isNotNull())).alias("entries"))


def _valid() -> Column:
    """Whether a match passes the check of its kind."""
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(kind == "ip", value.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "id", (F.length(digits) >= 4) | value.contains("@"))
        .otherwise(True)
    )


def _apart(spans: DataFrame) -> DataFrame:
    """The identifier-like words that don't overlap a span of a fixed format."""
    base = F.col("kind") != "id"
    forward = Window.partitionBy("row").orderBy("start", F.col("kind") == "id").rowsBetween(Window.unboundedPreceding, -1)
    backward = Window.partitionBy("row").orderBy(F.desc("start"), F.col("kind") != "id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        spans.withColumn("last_end", F.max(F.when(base, F.col("end"))).over(forward))
        .withColumn("next_start", F.min(F.when(base, F.col("start"))).over(backward))
        .filter(~base & (F.coalesce("last_end", F.lit(0)) <= F.col("start")) & (F.coalesce("next_start", F.col("end")) >= F.col("end")))
        .drop("last_end", "next_start")
    )


def trusted_patterns(seeds: DataFrame, others: DataFrame, totals: DataFrame, min_trust: float, min_support: int) -> DataFrame:
    """``(before)``: words whose followers are personal data.

    ``seeds`` and ``others`` hold ``(before, value)`` of known entities and of identifier-like words, ``totals``
    holds ``(before, total)``, how often a word occurs at all.
    """
    edges = seeds.withColumn("seed", F.lit(1.0)).unionByName(others.withColumn("seed", F.lit(0.0))).filter("before is not null")
    edges = edges.groupBy("before", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("n")).join(totals, "before")
    edges = store(edges, "edges")
    scores = edges.select("value", F.col("seed").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    known = -1
    for turn in count():
        scored = edges.join(scores, "value")
        patterns = scored.groupBy("before").agg(
            F.least(F.lit(1.0), F.sum(F.col("n") * F.col("score")) / F.max("total")).alias("trust"),
            F.sum(F.when(F.col("score") >= min_trust, 1).otherwise(0)).alias("support"),
        )
        patterns = store(patterns.filter((F.col("trust") >= min_trust) & (F.col("support") >= min_support)), f"patterns{turn}")
        # Scores never fall, so the trusted patterns only grow in number.
        known, before = patterns.count(), known
        if known == before:
            return patterns.select("before")
        reached = edges.join(patterns, "before", "left").groupBy("value")
        scores = reached.agg(F.max(F.greatest("seed", F.coalesce("trust", F.lit(0.0)))).alias("score"))


def find_private(
    docs: DataFrame, min_trust: float = 0.5, min_support: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, found)`` per row of ``docs``.

    ``found`` lists ``(kind, start, end)`` in code points, the end exclusive, by kind and start; it is empty for a text
    without personal data. The counts hold the fixed formats alone. A pattern is trusted if at least ``min_trust`` of the words that follow it
    are known entities, ``min_support`` different ones at least.
    """
    texts = texts_of(docs, id_column, text_column)
    matched = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.array(*map(_found, KINDS)).alias("kinds"))
    matched = store(matched.withColumn("kinds", F.filter("kinds", lambda x: F.size(x["entries"]) > 0)), "matches")
    entries = matched.select("row", F.explode("kinds").alias("k")).select("row", "k.kind", F.posexplode("k.entries").alias("at", "entry"))
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    placed = entries.select("row", "kind", "at", "entry.*").withColumn("end", end)
    placed = placed.withColumn("start", F.col("end") - F.length("value"))
    trimmed = F.when(F.col("kind") == "id", F.rtrim("value", F.lit(".,;:!?)]"))).otherwise(F.col("value"))
    placed = placed.withColumn("value", trimmed).withColumn("end", F.col("start") + F.length("value"))
    spans = store(placed.filter(_valid()).select("row", "kind", "start", "end", "value", "before"), "spans")

    base, others = spans.filter("kind != 'id'"), store(_apart(spans), "others")
    counted = texts.select(F.explode(F.split(F.lower("text"), BLANKS)).alias("before")).groupBy("before").agg(F.count("*").alias("total"))
    patterns = trusted_patterns(base.select("before", "value"), others.select("before", "value"), counted, min_trust, min_support)
    learned = others.join(patterns, "before", "left_semi")

    order = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    every = base.unionByName(learned).groupBy("row").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS[:-1]],
        F.array_sort(F.collect_list(F.struct(order.alias("place"), "start", "end", "kind"))).alias("found"),
    )
    found = F.transform("found", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return matched.select("row", "doc_id").join(every, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS[:-1]], F.coalesce(found, empty).alias("found")
    )


def redact(docs: DataFrame, found: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each span of ``found`` replaced by its kind in angle brackets, as ``<EMAIL>``.

    ``found`` is what ``find_private`` returned for ``docs``, and ids must be unique. Of overlapping spans the first is named and all are
    removed.
    """
    spans = found.select("doc_id", F.explode("found").alias("s")).select("doc_id", "s.*")
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    cut = spans.withColumn("from", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    cuts = cut.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end", "from", "kind"))).alias("spans to cut"), F.max("end").alias("end of cuts"))
    text = F.col(text_column)

    def piece(x: Column) -> Column:
        plain = F.substring(text, x["from"].cast("int") + 1, (x["start"] - x["from"]).cast("int"))
        return F.when(x["start"] >= x["from"], F.concat(plain, F.lit("<"), F.upper(x["kind"]), F.lit(">"))).otherwise("")

    masked = F.concat(F.array_join(F.transform("spans to cut", piece), ""), F.substring(text, F.col("end of cuts").cast("int") + 1, F.length(text)))
    joined = docs.join(cuts.withColumnRenamed("doc_id", "cuts of"), F.col(id_column) == F.col("cuts of"), "left")
    return joined.select(*[F.coalesce(masked, text).alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns])
