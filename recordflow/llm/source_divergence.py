"""Audit of how differently the sources of a language write.

Every source's share of each common term is compared with those of the other sources and of the whole language.
Copied texts are collapsed first: a text that occurs many times in a language is split into terms once, and its counts
are weighted by the number of its copies in each source.

Shares are exact integers: parts of a thousand million, rounded down, plus one. Two sources are compared over the terms that
one of them uses. The other terms differ by the same amount each, so they need no row of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.tables import store, text_blocks

# Byte for byte: A-Z as a-z, other letters and all non-ASCII characters as they are, blanks for the rest.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# A task hands on its counts once it holds so many.
HELD = 300_000
# Terms and sources that are compared at once.
SLICE_TERMS = 4096
BLOCK_SOURCES = 128


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``(lang, text, sources)``: each text once per language, with its number of copies in every source."""
    keyed = docs.withColumn("key", F.sha2("text", 256))
    copies = keyed.groupBy("lang", "key", "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy("lang", "key").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    return keyed.groupBy("lang", "key").agg(F.first("text").alias("text")).join(sources, ["lang", "key"]).drop("key")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source; the same term may come several times."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def release():
        for (lang, source), (counts, docs) in held.items():
            names = [pa.array([x] * len(counts), pa.string()) for x in (lang, source)]
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            numbers = [pa.array(counts.values(), pa.int64()), pa.array([docs[t] for t in counts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*names, terms, *numbers], names=["lang", "source", "term", "n", "docs"])
        held.clear()

    for block in text_blocks(batches, 1_000_000):
        texts = block.column("text").cast(pa.binary())
        for lang, text, sources in zip(block.column("lang").to_pylist(), texts.to_pylist(), block.column("sources").to_pylist(), strict=True):
            words = text.translate(FOLD).split()
            for source in sources if words else ():
                counts, docs = held.setdefault((lang, source["source"]), (Counter(), Counter()))
                copies = source["copies"]
                if copies == 1:
                    counts.update(words)
                    docs.update(set(words))
                else:
                    weighted = Counter(words)
                    counts.update({w: n * copies for w, n in weighted.items()})
                    docs.update(dict.fromkeys(weighted, copies))
        if sum(len(counts) for counts, _ in held.values()) > HELD:
            yield from release()
    yield from release()


def _share(count: Column | str, total: str, terms: str, smoothing: int) -> Column:
    """Smoothed share of a term, in exact integers of any size; null in a language without terms."""
    exact = F.expr(f"cast({total} as decimal(20,0)) + {smoothing} * cast({terms} as decimal(12,0))")
    return F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (count + F.lit(smoothing)).cast("decimal(20,0)"), F.nullif(exact, F.lit(0))) + 1


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the differences in share between all sources of two blocks, over one slice of terms."""
    for batch in batches:
        for row in range(batch.num_rows):
            lang, terms, same = (batch.column(c)[row].as_py() for c in ("lang", "terms", "same"))
            sides, used = [], []
            for side in ("left", "right"):
                sources, cells = (batch.column(f"{side}_{c}")[row].values for c in ("sources", "cells"))
                sides.append((sources.field("source"), sources.field("rest").to_numpy(zero_copy_only=False), cells))
                used.append(cells.field("term"))
            codes = pa.chunked_array(used).combine_chunks().dictionary_encode()
            places, n = codes.indices.to_numpy(), len(codes.dictionary)
            tables = []
            for (names, rest, cells), at in zip(sides, (places[: len(used[0])], places[len(used[0]) :]), strict=True):
                table = np.tile(rest, (n, 1))
                table[at, pc.index_in(cells.field("source"), value_set=names).to_numpy()] = cells.field("share").to_numpy()
                tables.append(table)
            (a, rest_a, _), (b, rest_b, _) = sides
            total = (terms - n) * np.abs(rest_a[:, None] - rest_b[None, :])
            for i in range(len(a)):
                total[i] += np.abs(tables[1] - tables[0][:, i : i + 1]).sum(axis=0)
            i, j = (x.ravel() for x in np.indices(total.shape))
            if same:
                i, j = i[i != j], j[i != j]
            found = [a.take(pa.array(i)), b.take(pa.array(j)), pa.array(total[i, j])]
            for source, item in ((found[0], found[1]),) if same else ((found[0], found[1]), (found[1], found[0])):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(i), pa.string()), source, item, found[2]], names=["lang", "source", "item", "value"])


def _pairs(groups: DataFrame, kept: DataFrame, cells: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for all pairs of sources of a language, compared in blocks of sources and slices of terms."""
    plan = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks"), F.greatest(F.lit(1), F.ceil(F.first("kinds") / SLICE_TERMS)).alias("slices")
    )
    block, piece = F.pmod(F.xxhash64("source"), F.col("blocks")).alias("block"), F.pmod(F.xxhash64("term"), F.col("slices")).alias("slice")
    members = groups.join(plan, "lang").groupBy("lang", block).agg(F.collect_list(F.struct("source", "rest")).alias("sources"), F.first("slices").alias("slices"))
    grid = members.select("lang", "block", "sources", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    terms = kept.join(plan, "lang").groupBy("lang", piece).agg(F.count("*").alias("terms"))
    used = cells.join(plan, "lang").groupBy("lang", piece, block).agg(F.collect_list(F.struct("term", "source", "share")).alias("cells"))
    sides = grid.join(terms, ["lang", "slice"], "left").join(used, ["lang", "slice", "block"], "left")
    nothing = F.array().cast("array<struct<term: string, source: string, share: bigint>>")
    sides = store(sides.select("lang", "slice", "block", "sources", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("cells", nothing).alias("cells")), "shares")

    def side(name, *more):
        return sides.select("lang", "slice", *more, F.col("block").alias(f"{name}_block"), F.col("sources").alias(f"{name}_sources"), F.col("cells").alias(f"{name}_cells"))

    both = side("left", "terms").join(side("right"), ["lang", "slice"]).filter("left_block <= right_block")
    both = both.withColumn("same", F.expr("left_block = right_block")).drop("slice", "left_block", "right_block")
    parts = both.mapInArrow(_differences, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of ``docs(lang, source, text)`` apart.

    Terms are runs of letters (A-Z as a-z) and non-ASCII characters; a language keeps those in at least ``min_documents`` of its
    documents, copies included. Part ``pair`` has a row for every other source of the language: the differences between both
    sources' shares, summed over all kept terms. Part ``term`` has the ``top`` terms whose share in the source most exceeds that in the
    language. Ranks start at 1 with the greatest value; ties go by the item's bytes.

    Null texts, languages and sources count as empty strings. A source without kept terms still has its pairs, and a language without any has
    pairs of value 0. Repeated rows are documents of their own.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    found = distinct_texts(docs).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = store(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term_counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_documents).drop("docs")
    kept = store(kept, "kept_terms")
    cells = counts.drop("docs").join(kept, ["lang", "term"])
    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("n_lang").alias("total_lang"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = store(groups.withColumn("rest", F.coalesce(_share(F.lit(0), "total", "kinds", smoothing), F.lit(0))), "sources")
    cells = cells.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), "total", "kinds", smoothing))
    above = cells.withColumn("value", F.col("share") - _share(F.col("n_lang"), "total_lang", "kinds", smoothing)).filter("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    terms = ranked(above.withColumnRenamed("term", "item"), "term").filter(F.col("rank") <= top)
    return ranked(_pairs(groups, kept, cells), "pair").unionByName(terms)
