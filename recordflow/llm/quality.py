"""Quality rules: rejects short, repetitive and boilerplate documents.

Two kinds of rule decide. The first looks at a document alone: too few words, or too many
words inside passages that repeat in it. The second looks across documents: lines found in
many different documents of one host are boilerplate (menus, notices, licence lines). Near copies of a text count as one
document, however many there are. A document
that has too few words without these lines is rejected, and ``remove_boilerplate`` takes them out of the others.

Everything is column expressions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tables import store

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
# A text's sketch is its least window hashes: for up to so many windows, similarity is exact, and beyond it an estimate.
SKETCH = 64
# Near copies are looked for under so many keys, each of which two of them share in most cases.
COPY_KEYS = 8
NEAR_PERCENT = 80


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def window_hashes(words: Column) -> Column:
    """Hash of every run of five words, in text order."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    return bound(words, lambda w: F.when(F.size(w) >= WINDOW, hashes(w)).otherwise(F.array().cast("array<bigint>")))


def covered_words(hashes: Column) -> Column:
    """How many words lie in windows whose hash occurs twice or more."""

    def count(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]),
        )
        return bound(F.array_sort(F.transform(same, lambda x: x["p"])), count)

    def of(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("p"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(bound(ordered, repeated))

    return bound(hashes, of)


def line_table(text: Column) -> Column:
    """``(hash, words)`` of every line with a word; case, digits and blanks don't tell lines apart."""

    return F.transform(lines_with_words(text), lambda line: F.struct(line_hash(line).alias("hash"), F.size(words(line)).alias("words")))


def line_hash(line: Column) -> Column:
    plain = F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), BLANKS, " ")
    return F.xxhash64(F.btrim(plain))


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def near(a: Column, b: Column) -> Column:
    """Whether two sketches stand for texts that share at least ``NEAR_PERCENT`` percent of their windows."""
    least = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return 100 * F.size(F.array_intersect(least, F.array_intersect(a, b))) >= NEAR_PERCENT * F.size(least)


def near_copies(texts: DataFrame) -> DataFrame:
    """``(exact, original)`` for ``texts(exact, sketch)`` that are near copies of another one.

    Under each key, texts are compared with the first one that has it. The least of those that are near is the original,
    which a whole group of near copies has in common.
    """

    def key(k: int) -> Column:
        return F.array_min(F.transform("sketch", lambda x: F.xxhash64(x, F.lit(k))))

    keys = [key(k) for k in range(COPY_KEYS)]
    keyed = texts.filter(F.size("sketch") > 0).select("exact", F.posexplode(F.array(*keys)).alias("kind", "key"))
    firsts = keyed.groupBy("kind", "key").agg(F.min("exact").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    pairs = keyed.join(firsts, ["kind", "key"]).filter("exact != original").select("exact", "original").distinct()
    originals = texts.select(F.col("exact").alias("original"), F.col("sketch").alias("other"))
    return pairs.join(texts, "exact").join(originals, "original").filter(near(F.col("sketch"), F.col("other"))).groupBy("exact").agg(F.min("original").alias("original"))


def boilerplate_lines(measured: DataFrame, max_line_documents: int) -> DataFrame:
    """``(host, hash)`` of the lines that more than ``max_line_documents`` different documents of the host hold."""
    held = measured.select("host", "exact", F.explode("lines").alias("line")).select("host", "exact", F.col("line.hash").alias("hash")).distinct()
    often = held.groupBy("host", "hash").count().filter(F.col("count") > max_line_documents).select(F.col("host").alias("of"), F.col("hash").alias("same"))
    copies = near_copies(measured.groupBy("exact").agg(F.first("sketch").alias("sketch")))
    different = (
        held.join(often, F.col("host").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("same")), "left_semi")
        .join(copies, "exact", "left")
        .select("host", "hash", F.coalesce("original", "exact").alias("document"))
        .distinct()
    )
    return different.groupBy("host", "hash").count().filter(F.col("count") > max_line_documents).drop("count")


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    max_line_documents: int = 50,
    max_boilerplate_percent: int = 80,
) -> DataFrame:
    """One row per document with its figures and whether it is kept.

    ``base_failed`` rejects fewer than ``min_words`` words or more than ``max_repeat_percent`` percent
    of the words in repeated windows. ``kept`` is false if ``base_failed``, if more than
    ``max_boilerplate_percent`` percent of the words lie in boilerplate lines, or if fewer than ``min_words`` lie outside them.
    ``boilerplate_lines`` holds the hashes of these lines, null if there are none.

    A line is boilerplate if more than ``max_line_documents`` different documents of its host hold it. Texts that share
    ``NEAR_PERCENT`` percent of their five-word windows or more are one document there, so copying a text many times, changed or not, doesn't
    turn its lines into boilerplate. A null host is a host of its own.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(host_column).cast("string").alias("host"), text.alias("text"))

    def figures(w: Column) -> Column:
        def of_windows(h: Column) -> Column:
            return F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                covered_words(h).cast("long").alias("n_repeat_words"),
                # The upper halves keep the order of the hashes.
                F.transform(F.slice(F.sort_array(F.array_distinct(h)), 1, SKETCH), lambda x: F.shiftright(x, 32).cast("int")).alias("sketch"),
            )

        return bound(window_hashes(w), of_windows)

    lines = lines_with_words(F.col("text"))
    measured = rows.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "host",
        bound(words(F.col("text")), figures).alias("f"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.xxhash64("text").alias("exact"),
        line_table(F.col("text")).alias("lines"),
    )
    measured = store(measured.select("row", "doc_id", "host", "f.*", "n_symbols", "n_dup_lines", "exact", "lines"), "quality")

    boilerplate = boilerplate_lines(measured, max_line_documents)
    found = measured.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    removed = (
        found.join(boilerplate, found["host"].eqNullSafe(boilerplate["host"]) & (found["hash"] == boilerplate["hash"]), "left_semi")
        .groupBy("row")
        .agg(F.sum("words").alias("boilerplate_words"), F.collect_set("hash").alias("boilerplate_lines"))
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    enough = (100 * F.col("boilerplate_words") <= max_boilerplate_percent * F.col("n_words")) & (F.col("n_words") - F.col("boilerplate_words") >= min_words)
    return (
        measured.drop("lines", "sketch")
        .join(removed, "row", "left")
        .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0).cast("long")))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & enough)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words",
            "boilerplate_lines",
        )
    )


def remove_boilerplate(docs: DataFrame, judged: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judged`` holds, without their boilerplate lines.

    ``judged`` holds rows that ``judge_quality`` returned for ``docs``, and ids must be unique.
    """
    found = judged.select(F.col("doc_id").alias("judged id"), F.col("boilerplate_lines").alias("lines to remove"))
    text, removed = F.col(text_column), F.col("lines to remove")
    left = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(removed, line_hash(line))), "\n")
    cleaned = F.when(removed.isNull(), text).otherwise(left).alias(text_column)
    joined = docs.join(found, F.col(id_column) == F.col("judged id"))
    return joined.select(*[cleaned if c == text_column else F.col(f"`{c}`") for c in docs.columns])
