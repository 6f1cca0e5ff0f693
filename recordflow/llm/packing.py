"""Training sequences of related documents.

Every document is cut into full windows, and what remains at its end is a tail. A tail is the
seed of a sequence: a BM25 index, split into shards, ranks the unused tails by all tokens of the seed, and
they fill the window in that order. The last one is cut where the window ends; its rest stays
available. So only the last sequence of a shard needs padding.

Tails are dealt to shards by a min-hash of their tokens, so similar ones meet. Tokenizers number their tokens by falling frequency, so
higher ids, which say more about a text, are chosen more often. A shard has a fixed number of tails.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tables import schema_with, store, text_blocks, texts_of
from recordflow.llm.tokens import token_counter

# Tails in a shard.
SHARD = 4096
# Tokens that more than one in so many tails hold have their weights in a table of all tails.
FREQUENT = 16
K1, B = 1.2, 0.75


class TailIndex:
    """BM25 over the token ids of some tails."""

    def __init__(self, tails: list[np.ndarray]):
        self.n = len(tails)
        sizes = np.fromiter(map(len, tails), np.int64, self.n)
        keys = np.repeat(np.arange(self.n) << 32, sizes) | np.concatenate(tails).astype(np.int64)
        keys, often = np.unique(keys, return_counts=True)
        doc, token = keys >> 32, keys & 0xFFFFFFFF
        self.begin = np.searchsorted(doc, np.arange(self.n + 1))
        _, term, frequency = np.unique(token, return_inverse=True, return_counts=True)
        idf = np.log1p((self.n - frequency + 0.5) / (frequency + 0.5))
        length = K1 * (1 - B + B * sizes / max(1.0, sizes.mean()))
        weight = idf[term] * often * (K1 + 1) / (often + length[doc])
        order = np.argsort(term, kind="stable")
        self.term, self.frequency = term, frequency
        self.posted, self.weight = doc[order], weight[order]
        self.stop = np.cumsum(frequency)
        frequent = np.flatnonzero(frequency * FREQUENT > self.n)
        self.row = np.full(len(frequency), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.table = np.zeros((len(frequent), self.n), np.float32)
        inside = self.row[term] >= 0
        self.table[self.row[term[inside]], doc[inside]] = weight[inside]

    def scores(self, doc: int) -> np.ndarray:
        """BM25 of every tail for the distinct tokens of one."""
        terms = self.term[self.begin[doc] : self.begin[doc + 1]]
        rows = self.row[terms]
        total = self.table[rows[rows >= 0]].sum(axis=0)
        rare = terms[(rows < 0) & (self.frequency[terms] > 1)].tolist()
        if rare:
            parts = [slice(self.stop[t] - self.frequency[t], self.stop[t]) for t in rare]
            total = total + np.bincount(np.concatenate([self.posted[p] for p in parts]), np.concatenate([self.weight[p] for p in parts]), self.n)
        return total


def best_first(scores: np.ndarray, head: int = 64) -> Iterator[int]:
    """Where scores are above zero, highest first. Mostly the first few are asked for, so the others are sorted only when needed."""
    near = np.flatnonzero(scores > 0)
    if len(near) > head:
        near = near[np.argpartition(-scores[near], head)]
    for part in (near[:head], near[head:]):
        yield from part[np.argsort(-scores[part], kind="stable")].tolist()


def shard_key(ids: np.ndarray) -> int:
    """Two tokens of a tail, drawn by weighted min-hashes: similar tails often draw the same ones. 0 without tokens."""
    tokens = np.unique(ids).astype(np.uint64)
    key = 0
    for multiplier in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93) if len(tokens) else ():
        with np.errstate(over="ignore"):
            mixed = (tokens + np.uint64(1)) * np.uint64(multiplier)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        drawn = -np.log((mixed.astype(np.float64) + 1) / 2.0**64) / np.log(tokens + np.uint64(2))
        key = key << 31 | int(tokens[np.argmin(drawn)])
    return key


def pack_tails(tails: list[np.ndarray], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(seed, tail, start, length, offset)`` of every piece; pieces of one seed form a sequence."""
    index = TailIndex(tails)
    done, left = [0] * index.n, [len(t) for t in tails]
    free = np.ones(index.n, bool)
    next_free = 0
    for seed in range(index.n):
        if not free[seed]:
            continue
        offset, ranked = 0, None
        tail = seed
        while True:
            length = min(left[tail], window - offset)
            yield seed, tail, done[tail], length, offset
            offset, done[tail], left[tail] = offset + length, done[tail] + length, left[tail] - length
            free[tail] = left[tail] > 0
            if offset == window:
                break
            if ranked is None:
                ranked = best_first(index.scores(seed) * free)
            tail = next((t for t in ranked if free[t]), None)
            if tail is not None:
                continue
            while next_free < index.n and not free[next_free]:
                next_free += 1
            if next_free == index.n:
                break
            tail = next_free


PIECE = "start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    keep_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard: int = SHARD,
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    A document is its token ids, without added special tokens, and ``end_id``; a null or empty text is ``end_id`` alone. Every id lies in exactly one piece.
    Columns: ``doc_id``; ``start``, the document's ids before the piece; ``length``; ``ids_crc32`` of the ids as little-endian
    unsigned 32-bit integers; ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence, which has no gaps; and ``ids``, these
    integers as bytes, if ``keep_ids``.
    """
    texts = texts_of(docs, id_column, text_column)
    id_type = texts.schema["doc_id"].dataType

    def cut(batches):
        counter = token_counter(tokenizer_file)
        end = np.array([end_id], np.uint32)
        for block in text_blocks(batches):
            rows: list[tuple] = []
            for k, ids in enumerate(counter.encode(block.column("text").to_pylist())):
                ids = np.concatenate([ids, end])
                for start in range(0, len(ids), window):
                    raw = ids[start : start + window].tobytes()
                    full = len(raw) == 4 * window
                    key = 0 if full else shard_key(ids[start:-1])
                    rows.append((k, start, len(raw) // 4, zlib.crc32(raw), len(ids), raw if keep_ids or not full else None, full, key))
            owner, *columns = zip(*rows, strict=True)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_(), pa.int64())
            arrays = [block.column("doc_id").take(pa.array(owner)), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "full", "key"])

    pieces = texts.mapInArrow(cut, schema_with(id_type, f"{PIECE}, full boolean, key long"))
    pieces = store(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    tails = pieces.filter("not full")
    shards = max(1, -(-tails.count() // (4 * shard)))
    dealt = tails.repartitionByRange(shards, "key", "piece").sortWithinPartitions("key", "piece")

    def fill(batches):
        for rows in _shards(batches, shard):
            ids = [np.frombuffer(x, np.uint32) for x in rows.column("ids").to_pylist()]
            seed, tail, start, length, offset = map(np.array, zip(*pack_tails(ids, window), strict=True))
            raw = [ids[t][s : s + n].tobytes() for t, s, n in zip(tail.tolist(), start.tolist(), length.tolist(), strict=True)]
            numbers = {c: rows.column(c).to_numpy() for c in ("start", "doc_tokens", "piece")}
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(tail)),
                    pa.array(numbers["start"][tail] + start),
                    pa.array(length),
                    pa.array([zlib.crc32(x) for x in raw], pa.int64()),
                    pa.array(numbers["doc_tokens"][tail]),
                    pa.array(raw if keep_ids else [None] * len(raw), pa.binary()),
                    pa.array(2 * numbers["piece"][seed] + 1),
                    pa.array(offset),
                ],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id", "offset"],
            )

    packed = dealt.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "piece").mapInArrow(
        fill, schema_with(id_type, f"{PIECE}, sequence_id long, offset long")
    )
    whole = pieces.filter("full").select(*packed.columns[:6], (2 * F.col("piece")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    every = whole.unionByName(packed)
    return every if keep_ids else every.drop("ids")


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in runs of ``size``, the last one shorter."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, size - rows)
            batch = batch.slice(part.num_rows)
            held.append(part)
            rows += part.num_rows
            if rows == size:
                yield pa.concat_batches(held)
                held, rows = [], 0
    if held:
        yield pa.concat_batches(held)
