"""Near-duplicate documents by SimHash, compared exactly in tiles.

A document's fingerprint has 64 bits; each is the majority of that bit over the hashes of its
word shingles. Documents whose fingerprints differ in few bits are linked, and linked
documents form components.

Every pair of fingerprints within the radius is found. Equal fingerprints are compared once. The
distinct ones are laid out in tiles of equal population counts, taken over each quarter of the bits, since
fingerprints within ``r`` bits have population counts that differ by ``r`` at most. Only the other tile pairs
are skipped; the rest is compared by exclusive-or and bit count on whole arrays.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tables import schema_with, store, text_blocks, texts_of
from recordflow.operators.components import connected_components

QUARTERS = 4
# Fingerprints in a tile: two of them are compared in 16 million steps.
TILE = 4096
FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of one text as an unsigned 64-bit integer; 0 for a text without words."""
    words = text.encode("utf-8", "replace").translate(FOLD).split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(seed)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(texts: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)`` with the bits as a signed long."""

    def compute(batches):
        for block in text_blocks(batches):
            prints = np.array([fingerprint(t, shingle) for t in block.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return texts.mapInArrow(compute, schema_with(texts.schema["doc_id"].dataType, "fingerprint long"))


def _offsets(radius: int) -> list[list[int]]:
    """Differences of population counts within the radius, one of each pair of opposite ones."""
    every = product(range(-radius, radius + 1), repeat=QUARTERS)
    return [list(d) for d in every if sum(map(abs, d)) <= radius and d >= (0,) * QUARTERS]


def _labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least member of each node's component, for links between ``a`` and ``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links that connect what lies within the radius: rows of two fingerprints, under one for each fingerprint."""
    found = []
    step = max(1, (1 << 18) // max(1, len(right)))
    for at in range(0, len(left), step):
        near = np.bitwise_count(left[at : at + step, None] ^ right[None, :]) <= radius
        i, j = np.nonzero(near)
        found.append(np.stack([i + at, j]))
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    # Links within a component say no more than that it is one.
    both = np.concatenate([left, right])
    values, node = np.unique(both, return_inverse=True)
    label = _labels(node[i], node[len(left) + j], len(values))
    linked = np.flatnonzero(label != np.arange(len(values)))
    return np.stack([values[linked], values[label[linked]]])


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """``(u, v)``: links between distinct fingerprints that join all those within ``radius`` bits of each other."""
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(0xFFFF)).cast("int") for k in range(QUARTERS)]
    counted = distinct.select("fingerprint", F.array(*quarter).alias("counts"))
    tiles = counted.groupBy("counts").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    spread = counted.join(tiles, "counts").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
    tiled = store(spread.groupBy("counts", "tile").agg(F.collect_list("fingerprint").alias("prints")), "tiles")
    offsets = F.array(*[F.array(*map(F.lit, d)) for d in _offsets(radius)])
    left = tiled.select(F.col("counts").alias("own"), F.col("tile").alias("own_tile"), F.col("prints").alias("left"), F.explode(offsets).alias("offset"))
    left = left.withColumn("counts", F.zip_with("own", "offset", lambda a, b: a + b))
    pairs = left.join(tiled.withColumnRenamed("prints", "right"), "counts").filter((F.col("own") != F.col("counts")) | (F.col("own_tile") <= F.col("tile")))

    def compare(batches):
        for batch in batches:
            for k in range(0, batch.num_rows):
                a, b = (batch.column(c)[k].values.to_numpy().view(np.uint64) for c in (0, 1))
                links = compare_tiles(a, b, radius)
                if links.size:
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in links], names=["u", "v"])

    return pairs.select("left", "right").mapInArrow(compare, "u long, v long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Words are what lies between white space, with A-Z as a-z. Texts of fewer than ``shingle`` words are one
    shingle; texts without words have fingerprint zero and are linked like others. ``fingerprint`` is written as 16 hexadecimal
    digits. ``component_id`` is the least ``doc_id`` reachable over links of ``radius`` bits or fewer, null ids aside.
    """
    prints = store(fingerprints(texts_of(docs, id_column, text_column), shingle), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    links = store(link_fingerprints(distinct, radius), "links")
    joined = distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
    joined = joined.select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    component = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(component, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
