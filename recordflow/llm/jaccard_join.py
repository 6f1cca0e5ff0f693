"""Documents that share most of their word runs, by an exact Jaccard join.

A document is the set of its distinct runs of words. Sort the runs of all documents in any one order: two sets that are similar enough must then have
runs in common among the first few of each, its prefix. This holds for every order, so a pair is verified only if its prefixes meet
under several orders:

1. By hash. Each set shows a fifth of its runs, and stays if a quarter of these are shown by others too.
2. The rarest first among the sets that stay, which puts passages that many documents share last. Sets whose prefixes meet, directly or over others, form a group.
3. Groups are cut into tiles of bounded size, and every two tiles of a group are compared with arrays: under two orders of their own, then by the size of the intersection.

Two tiles return links that connect what is similar, not all similar pairs, so copies cost no more than they have to. Equal sets are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.decontamination import gram_hashes, word_hashes, word_spans
from recordflow.llm.tables import schema_with, store, text_blocks, texts_of, utf8
from recordflow.operators.components import connected_components

# A-Z as a-z, 0 for what separates words.
FOLD = np.array([b + 32 if 65 <= b <= 90 else 0 if b == 32 or 9 <= b <= 13 else b for b in range(256)], np.uint8)
# Under the first order a set shows one more of so many runs than it must, and has to meet others in as many.
SPARE = 20
# Sets in a tile, and word runs in all of them.
TILE_SETS, TILE_RUNS = 1024, 1 << 20
# Numbers of a list of sets that are sent to every task; longer lists are joined by shuffles.
SENT = 1 << 20


def run_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct run hashes of all texts, one text after the other, and their number in each."""
    data, begins = utf8(texts)
    # A zero byte belongs to words; byte 1 stands for it, and byte 255, which no text has, for byte 1.
    data = np.where(data == 1, np.uint8(255), np.where(data == 0, np.uint8(1), data))
    folded, starts, stops, owner = word_spans(data, begins[:-1], FOLD)
    words = word_hashes(folded, starts, stops)
    n_words = np.bincount(owner, minlength=len(texts))
    runs = gram_hashes(words, owner, size)
    whole = runs != np.iinfo(np.uint64).max
    owners, runs = owner[whole], runs[whole]
    first = np.cumsum(n_words) - n_words
    for k in range(1, size):
        short = np.flatnonzero(n_words == k)
        owners = np.concatenate([owners, short])
        runs = np.concatenate([runs, gram_hashes(words, owner, k)[first[short]]])
    order = np.lexsort((runs, owners))
    owners, runs = owners[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owners[1:] != owners[:-1])
    return runs[new].view(np.int64), np.bincount(owners[new], minlength=len(texts))


def _keys(runs: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A 128-bit hash of each set."""
    raw, ends = runs.tobytes(), np.cumsum(sizes) * 8
    return pa.array([xxhash.xxh3_128_digest(raw[e - 8 * n : e]) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary())


def _lists(runs: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(runs))


def prefix_size(n, percent: int):
    """Runs of a set of ``n`` that may miss in one of ``percent`` similarity or more, and one: the first so many of both have one in common."""
    return n - (percent * n + 99) // 100 + 1


def _first_runs(size: int, percent: int):
    """A function for Arrow batches of ``(doc_id, text, text_hash)`` that gives the size, the hash and the first runs of each text's set."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            runs, sizes = run_hashes(block.column("text"), size)
            shown = np.where(sizes > 0, prefix_size(sizes, percent) + sizes // SPARE, 0)
            ahead = np.arange(len(runs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            prefix = _lists(runs[ahead < np.repeat(shown, sizes)], shown)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("text_hash"), pa.array(sizes), _keys(runs, sizes), prefix], names=["doc_id", "text_hash", "n", "key", "prefix"]
            )

    return find


def _whole_sets(size: int):
    """A function for Arrow batches of ``text`` that gives each text's set and its hash."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            runs, sizes = run_hashes(block.column("text"), size)
            yield pa.RecordBatch.from_arrays([_keys(runs, sizes), _lists(runs, sizes)], names=["key", "runs"])

    return find


def _meet(codes: np.ndarray, owner: np.ndarray, n: int, split: int) -> np.ndarray:
    """Number of common codes of each of the first ``split`` of ``n`` sets with each of the others."""
    total = np.zeros((split, n - split), np.float32)
    # Codes on one side alone can't meet.
    sides = np.zeros((2, int(codes.max(initial=-1)) + 1), bool)
    sides[(owner >= split).astype(int), codes] = True
    shared = np.cumsum(sides.all(axis=0)) - 1
    both = sides.all(axis=0)[codes]
    codes, owner = shared[codes[both]], owner[both]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    step = max(64, (1 << 22) // max(1, n))
    for low in range(0, int(codes.max(initial=-1)) + 1, step):
        a, b = np.searchsorted(codes, [low, low + step])
        table = np.zeros((n, step), np.float32)
        table[owner[a:b], codes[a:b] - low] = 1
        total += table[:split] @ table[split:].T
    return total


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each set on the left and each on the right are ``percent`` similar or more."""
    sets = [*left, *right]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    runs, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ahead = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    a, b = sizes[: len(left), None], sizes[None, len(left) :]
    found = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
    with np.errstate(over="ignore"):
        mixed = runs * np.int64(-7046029254386353131)
    # Two more orders: the rarest of these sets' runs first, and an arbitrary one.
    for order in (np.lexsort((mixed[codes], counts[codes], owner)), np.lexsort((mixed[codes], owner))):
        kept = order[ahead < np.repeat(prefix_size(sizes, percent), sizes)]
        found &= _meet(codes[kept], owner[kept], len(sets), len(left)) > 0
    rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    if len(rows):
        chosen = np.concatenate([rows, columns + len(left)])
        number = np.full(len(sets), -1)
        number[chosen] = np.arange(len(chosen))
        held = number[owner] >= 0
        common = _meet(codes[held], number[owner[held]], len(chosen), len(rows)).astype(np.int64)
        union = a[rows] + b[:, columns] - common
        found[np.ix_(rows, columns)] &= 100 * common >= percent * union
    return found


def connecting(found: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all that is linked in ``found``: as few as there are nodes, at most."""
    open_rows, open_columns = np.ones(len(left), bool), np.ones(len(right), bool)
    for start in np.flatnonzero(found.any(axis=1)).tolist():
        if not open_rows[start]:
            continue
        open_rows[start] = False
        rows = np.array([start])
        while len(rows):
            columns = np.flatnonzero(found[rows].any(axis=0) & open_columns)
            open_columns[columns] = False
            yield from ((int(left[start]), int(right[j])) for j in columns)
            rows = np.flatnonzero(found[:, columns].any(axis=1) & open_rows) if len(columns) else columns
            open_rows[rows] = False
            yield from ((int(left[start]), int(left[i])) for i in rows)


def _compare(percent: int):
    """A function for Arrow batches of tile pairs that returns links between their sets."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                left, right = (batch.column(c)[k].values for c in ("left", "right"))
                found = similar(*([x.values.to_numpy() for x in side.field("runs")] for side in (left, right)), percent)
                pairs = [p for p in connecting(found, left.field("node").to_numpy(), right.field("node").to_numpy()) if p[0] != p[1]]
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs, strict=True)], names=["u", "v"])

    return links


def _sent(rows: DataFrame) -> DataFrame:
    """The rows as a table to send to every task, if they are few enough."""
    return F.broadcast(rows) if rows.count() <= SENT else rows


def _repeated(shown: DataFrame) -> DataFrame:
    """Runs that several of ``shown(node, run)`` have: their number and the least node."""
    return shown.groupBy("run").agg(F.count("*").alias("nodes"), F.min("node").alias("least")).filter("nodes > 1")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of the sets whose prefixes meet, directly or over others, with the rarest runs first."""
    every = sets.select("node", "n", F.explode("runs").alias("run"))
    repeated = every.join(_repeated(every).select("run", "nodes"), "run")
    in_set = Window.partitionBy("node")
    # Runs of one set alone are the rarest: they come before the repeated ones in its prefix.
    place = F.col("n") - F.count("*").over(in_set) + F.row_number().over(in_set.orderBy("nodes", "run"))
    prefix = store(repeated.withColumn("place", place).filter(F.expr(f"place <= n - ceil({percent} * n / 100) + 1")).select("node", "run"), "prefixes")
    return connected_components(store(prefix.join(_repeated(prefix), "run").select(F.col("node").alias("u"), F.col("least").alias("v")).distinct(), "meetings"))


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Words are what lies between white space, with A-Z as a-z. ``n_shingles`` counts the distinct runs of ``size`` words; a text of fewer words
    is one run. Two documents are linked if they share at least ``percent`` of the runs that either has. ``component_id`` is
    the least ``doc_id`` reachable over links, null ids aside. A text without words is linked to nothing: its component is its own id.
    """
    id_type = docs.schema[id_column].dataType
    texts = texts_of(docs, id_column, text_column).withColumn("text_hash", F.xxhash64("text"))
    firsts = texts.mapInArrow(_first_runs(size, percent), schema_with(id_type, "text_hash long, n long, key binary, prefix array<long>"))
    firsts = store(firsts, "first_runs")
    # One set of each kind stands for all equal ones.
    whole = firsts.groupBy("key").agg(*[F.min(c).alias(c) for c in ("doc_id", "text_hash", "n")], F.first("prefix").alias("prefix"))
    kinds = store(whole.withColumn("node", F.monotonically_increasing_id()), "kinds")

    shown = kinds.select("node", F.explode("prefix").alias("run"))
    met = shown.join(_repeated(shown), "run").groupBy("node").agg(F.count("*").alias("met"))
    # Similar sets may be smaller, and then show fewer runs.
    enough = F.expr(f"met > floor(ceil({percent} * n / 100) / {SPARE})")
    left = store(kinds.join(met, "node").filter(enough).select("node", "key", "n", "text_hash"), "left")

    hashes = left.select("text_hash").distinct()
    chosen = texts.select("text", "text_hash").join(_sent(hashes), "text_hash", "left_semi").select("text")
    sets = chosen.mapInArrow(_whole_sets(size), "key binary, runs array<long>").join(_sent(left.select("key", "node", "n")), "key")
    sets = store(sets.groupBy("node").agg(F.first("n").alias("n"), F.first("runs").alias("runs")), "sets")

    groups = store(_groups(sets, percent).join(sets.select("node", "n"), "node"), "groups")
    tiles = groups.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("n") / TILE_RUNS)).alias("tiles"))
    placed = groups.join(tiles, "component").select("node", "component", F.pmod(F.xxhash64("node"), F.col("tiles")).alias("tile"))
    tiled = sets.select("node", "runs").join(_sent(placed), "node").groupBy("component", "tile").agg(F.collect_list(F.struct("node", "runs")).alias("sets"))
    tiled = store(tiled, "tiles")
    right = tiled.select("component", F.col("tile").alias("other"), F.col("sets").alias("right"))
    pairs = tiled.withColumnRenamed("sets", "left").join(right, "component").filter("tile <= other")
    links = store(pairs.select("left", "right").mapInArrow(_compare(percent), "u long, v long"), "links")

    linked = kinds.select("key", "node", "doc_id").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(least, "component").select("key", "component_id")
    return firsts.select("doc_id", "n", "key").join(named, "key").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
