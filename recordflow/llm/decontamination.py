"""Benchmark decontamination by winnowing.

A window is a run of ``window`` consecutive words of a benchmark item (or a shorter item as a whole). To find
every document word inside a window, each text is reduced to fingerprints: among the hashes
of its ``gram``-word runs, the least of every ``window - gram + 1`` neighbours is kept. Two texts that
share a window keep the same run inside it, so joining the kept runs misses no shared
window. Each joined run is then extended to the windows around it, which are
compared as text.

Documents whose runs match nothing are dropped early by a bit table of the benchmark's
run hashes. It has a fixed size, so it can be sent to every task however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.tables import store, text_blocks, texts_of, utf8

# The bit table has 2**24 bits (2 MB), collected as at most 2**18 numbers.
TABLE_BITS = 24

FOUND = "row long, n_words long, hits array<struct<start: int, size: int, gram: string, context: array<string>>>"


def _fold() -> np.ndarray:
    """The byte that stands for each byte in words: A-Z as a-z, and 0 between words."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    for a, b in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        table[a : b + 1] = 0
    return table


FOLD = _fold()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_spans(data: np.ndarray, begins: np.ndarray, fold: np.ndarray = FOLD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, and first byte, end and text number of every word in joined texts."""
    folded = fold[data]
    inside = folded != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[begins] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return folded, starts, stops, np.searchsorted(begins, starts, side="right") - 1


def word_hashes(folded: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(folded), dtype=np.int64) - np.repeat(
        np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(folded)]]))
    )
    with np.errstate(over="ignore"):
        values = _mix(folded.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(8)))
        values[folded == 0] = 0
        return _mix(np.add.reduceat(values, starts) + (stops - starts).astype(np.uint64))


def gram_hashes(words: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words from each word on; the highest value where the text ends before."""
    n = len(words) - size + 1
    out = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    if n > 0:
        with np.errstate(over="ignore"):
            total = np.full(n, size, np.uint64)
            for k in range(size):
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
            out[:n] = np.where(texts[:n] == texts[size - 1 :], _mix(total) >> np.uint64(1), out[:n])
    return out


def winnow(hashes: np.ndarray, neighbours: int) -> np.ndarray:
    """Where a hash is the least of some ``neighbours`` consecutive ones."""
    n = len(hashes) - neighbours + 1
    if n <= 0:
        return np.ones(len(hashes), bool)
    least = hashes[:n].copy()
    for k in range(1, neighbours):
        np.minimum(least, hashes[k : k + n], out=least)
    chosen = np.zeros(len(hashes), bool)
    for k in range(neighbours):
        chosen[k : k + n] |= hashes[k : k + n] == least
    return chosen


def _runs(gram: int, window: int, short_sizes: Sequence[int], table=None):
    """A function for Arrow batches of ``(row, text)`` that finds each text's kept runs, those of the table if given."""

    def find(batches):
        bits = None if table is None else table.value
        for block in text_blocks(batches):
            data, begins = utf8(block.column("text"))
            folded, starts, stops, owner = word_spans(data, begins[:-1])
            words = word_hashes(folded, starts, stops)
            first = np.searchsorted(owner, np.arange(block.num_rows + 1))
            hits: list[list[dict]] = [[] for _ in range(block.num_rows)]
            raw = folded.tobytes()
            for size in [gram, *short_sizes]:
                hashes = gram_hashes(words, owner, size)
                real = hashes != np.iinfo(np.uint64).max
                # An item shorter than a window is a window itself, so all runs of its size count.
                chosen = real & winnow(hashes, window - gram + 1) if size == gram and gram not in short_sizes else real
                if bits is not None:
                    slot = hashes & np.uint64((1 << TABLE_BITS) - 1)
                    chosen &= (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                for w in np.flatnonzero(chosen).tolist():
                    text = int(owner[w])
                    a, b = int(first[text]), int(first[text + 1])
                    around = (max(a, w - window + gram), min(b, w + window))
                    seen = [raw[starts[i] : stops[i]].decode() for i in range(*around)]
                    here = w - around[0]
                    run = " ".join(seen[here : here + size])
                    if size == gram:
                        hits[text].append({"start": around[0] - a, "size": window, "gram": run, "context": seen})
                    if size in short_sizes:
                        hits[text].append({"start": w - a, "size": size, "gram": run, "context": seen[here : here + size]})
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), pa.array(np.diff(first)), pa.array(hits, FOUND_HITS)], names=["row", "n_words", "hits"]
            )

    return find


FOUND_HITS = pa.list_(
    pa.struct([("start", pa.int32()), ("size", pa.int32()), ("gram", pa.string()), ("context", pa.list_(pa.string()))])
)


def _bit_table(grams: DataFrame, gram: int, sizes: Sequence[int]) -> np.ndarray:
    """Bits of the benchmark's run hashes; ``grams`` has a column ``gram`` of runs as text."""

    def slots(batches):
        for batch in batches:
            data, begins = utf8(batch.column("gram"))
            folded, starts, stops, owner = word_spans(data, begins[:-1])
            words, first = word_hashes(folded, starts, stops), np.searchsorted(owner, np.arange(batch.num_rows))
            length = np.bincount(owner, minlength=batch.num_rows)
            slot = np.zeros(batch.num_rows, np.uint64)
            for size in {gram, *sizes}:
                rows = np.flatnonzero(length == size)
                slot[rows] = gram_hashes(words, owner, size)[first[rows]] & np.uint64((1 << TABLE_BITS) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64))], names=["slot"])

    filled = (
        grams.select("gram")
        .mapInArrow(slots, "slot long")
        .groupBy(F.shiftright("slot", 6).alias("place"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[filled["place"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` per row of ``docs``.

    Words are runs of digits, lower-cased letters A-Z and all characters beyond ASCII. ``n_hit`` counts the
    document's words inside any window of any item, ``n_items`` the items with such windows, and
    ``items_sha256`` hashes their ids, sorted as text and joined by commas. Items without words have no window.
    The words of an item with a null id are hit, but it isn't listed; rows that repeat an item's id count as
    one item.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.coalesce(F.col(item_text_column), F.lit("")).alias("text"))
    items = items.distinct().withColumn("row", F.monotonically_increasing_id())
    items = store(items, "items")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    item_words = F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    split = items.select("item", item_words.alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    windows = store(
        split.select("item", "words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at")).select(
            "item", "size", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("window")
        ).distinct(),
        "windows",
    )
    short_sizes = sorted(r["size"] for r in windows.filter(F.col("size") < window).select("size").distinct().collect())
    whole = items.select("row", "text").mapInArrow(_runs(gram, window, short_sizes), FOUND)
    grams = store(whole.select(F.explode("hits").alias("hit")).select("hit.gram").distinct(), "grams")
    table = spark.sparkContext.broadcast(_bit_table(grams, gram, short_sizes))

    texts = texts_of(docs, id_column, text_column).withColumn("row", F.monotonically_increasing_id())
    found = _with_ids(texts, _runs(gram, window, short_sizes, table))
    found = store(found, "runs")
    hits = found.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(grams, "gram", "left_semi")
    # Extend each joined run to all windows around it that lie in the document.
    inside = F.size("context") - F.col("size")
    around = (
        hits.filter(inside >= 0)
        .select("row", "start", "size", "context", F.explode(F.sequence(F.lit(0), inside)).alias("at"))
        .select("row", (F.col("start") + F.col("at")).alias("start"), "size", F.array_join(F.slice("context", F.col("at") + 1, F.col("size")), " ").alias("window"))
        .distinct()
    )
    shared = store(around.join(windows.select("window").distinct(), "window", "left_semi"), "shared")
    order = Window.partitionBy("row").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("start") + F.col("size")
    covered = shared.select("row", stop.alias("stop"), F.greatest("start", F.coalesce(F.max(stop).over(order), F.lit(0))).alias("from"))
    n_hit = covered.groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("stop") - F.col("from"))).alias("n_hit"))
    listed = (
        shared.select("row", "window")
        .distinct()
        .join(windows.filter("item is not null"), "window")
        .select("row", "item")
        .distinct()
        .groupBy("row")
        .agg(F.count("*").alias("n_items"), F.array_join(F.array_sort(F.collect_list("item")), ",").alias("items"))
    )
    return (
        found.select("row", "doc_id", "n_words")
        .join(n_hit.join(listed, "row", "left"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )


def _with_ids(texts: DataFrame, find) -> DataFrame:
    """The runs of each text beside its id."""

    def with_ids(batches):
        for block in text_blocks(batches):
            for found in find([block]):
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), *found.columns], names=["doc_id", *found.schema.names])

    schema = T.StructType([texts.schema["doc_id"], *T.StructType.fromDDL(FOUND).fields])
    return texts.mapInArrow(with_ids, schema)
