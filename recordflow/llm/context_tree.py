"""Scores texts with a byte-level language model: context-tree weighting.

The next byte is predicted bit by bit. For each bit, given the bits before it in the byte, every context of up to
five preceding bytes has a Krichevsky-Trofimov estimate from its counts, and the estimates of all depths are mixed with the
weights that follow from how well each depth codes the training texts. The negative logarithm of a text's probability
is its code length.

The model grows with the training texts, so no task holds all of it. Each task bundles its texts into blocks. A block lists the
contexts and words it needs, these lists are summed into the counts of the model, and each block gets back what it asked for.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.decontamination import word_hashes, word_spans
from recordflow.llm.tables import schema_with, store, text_blocks, texts_of, utf8

DEPTH = 5
# Stands before and after each text; no UTF-8 text holds it.
EDGE = 0xFF
BLOCK = 48_000_000
# Bytes of text in the arrays that a task holds at once.
STEP = 1_000_000
# Keys of words have the sign bit, keys of bytes don't; this one stands for the end of a text.
WORD = -(1 << 63)
HALF = math.log(0.5)


def _blank_fold() -> np.ndarray:
    """The byte that stands for each byte in words between white space: A-Z as a-z, 0 for white space."""
    table = np.arange(256, dtype=np.uint8)
    table[0x41:0x5B] += 0x20
    table[0] = EDGE
    table[[0x20, *range(0x09, 0x0E)]] = 0
    return table


WORDS = _blank_fold()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def byte_keys(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and the end of each: its context and itself as a number, and the text's number.

    The nearest byte of the context comes first in the number, the predicted byte last.
    """
    sizes = np.diff(begins)
    n = len(sizes)
    place = np.arange(len(data)) + np.repeat(np.arange(1, n + 1) * DEPTH, sizes)
    padded = np.full(len(data) + (n + 1) * DEPTH, EDGE, np.uint8)
    padded[place] = LOWER[data]
    predicted = np.concatenate([place, begins[1:] + np.arange(1, n + 1) * DEPTH])
    owner = np.concatenate([np.repeat(np.arange(n), sizes), np.arange(n)])
    key = np.zeros(len(predicted), np.int64)
    for back in range(1, DEPTH + 1):
        key = key << 8 | padded[predicted - back]
    return key << 8 | padded[predicted], owner


def word_keys(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every word, and of the end of every text."""
    folded, starts, stops, owner = word_spans(data, begins[:-1], WORDS)
    hashes = word_hashes(folded, starts, stops).view(np.int64) | WORD
    ends = np.full(len(begins) - 1, WORD, np.int64)
    return np.concatenate([hashes, ends]), np.concatenate([owner, np.arange(len(ends))])


def _tally(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, distinct = pd.factorize(keys)
    return distinct, np.bincount(codes, weights, len(distinct))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after raising the argument by eight."""
    raised = x + 8
    product = np.ones_like(x)
    for k in range(8):
        product *= x + k
    series = 1 / (12 * raised) - 1 / (360 * raised**3) + 1 / (1260 * raised**5)
    return (raised - 0.5) * np.log(raised) - raised + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to such counts of bits."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1.0)


class Level:
    """The nodes of one depth for one bit of the byte, from sorted ``context << 8 | byte`` keys and their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bit: int):
        byte = keys & 0xFF
        self.of_key = keys >> 8 << 8 | (1 << bit | byte >> (8 - bit))
        self.nodes, self.at = np.unique(self.of_key, return_inverse=True)
        one = byte >> (7 - bit) & 1
        self.ones = np.bincount(self.at, counts * one, len(self.nodes))
        self.zeros = np.bincount(self.at, counts * (1 - one), len(self.nodes))
        self.weigh(None)

    def weigh(self, below: np.ndarray | None) -> None:
        """Weighted log probability of the nodes, given the sum of those of their children; none at the greatest depth."""
        own = log_kt(self.zeros, self.ones)
        self.log_weighted = own if below is None else np.logaddexp(HALF + own, HALF + below)
        self.stop = np.ones(len(own)) if below is None else np.exp(HALF + own - self.log_weighted)
        self.one = (self.ones + 0.5) / (self.ones + self.zeros + 1)
        self.seen = self.ones + self.zeros > 0


def _parents(nodes: np.ndarray) -> np.ndarray:
    """The same bit's node with the farthest context byte left out."""
    return nodes >> 16 << 8 | nodes & 0xFF


def branch(keys: np.ndarray, counts: np.ndarray, top: int = 2) -> tuple[list[Level], np.ndarray]:
    """For each bit, the nodes of depth ``top`` and, per key, the mixed probability of a one from that depth down."""
    tops, mixed = [], np.empty((8, len(keys)))
    depths = [(keys, counts)]
    for _ in range(DEPTH - top):
        above, total = depths[-1]
        shorter, at = np.unique(above >> 16 << 8 | above & 0xFF, return_inverse=True)
        depths.append((shorter, np.bincount(at, total, len(shorter))))
    for bit in range(8):
        levels = [Level(k, c, bit) for k, c in depths]
        for deep, high in zip(levels, levels[1:], strict=False):
            parent = np.searchsorted(high.nodes, _parents(deep.nodes))
            high.weigh(np.bincount(parent, deep.log_weighted, len(high.nodes)))
        at = levels[0].at
        one, seen = levels[0].one[at], levels[0].seen[at]
        for deep, high in zip(levels, levels[1:], strict=False):
            at = np.searchsorted(high.nodes, _parents(deep.nodes))[at]
            # A context that training never met says nothing; the next shorter one decides.
            one = np.where(seen, high.stop[at] * high.one[at] + (1 - high.stop[at]) * one, high.one[at])
            seen = high.seen[at]
        mixed[bit] = np.where(seen, one, np.nan)
        tops.append(levels[-1])
    return tops, mixed


class Trunk:
    """The depths 0 and 1, which have at most 256 * 255 nodes: arrays by nearest byte and bit node."""

    def __init__(self, sums: pd.DataFrame):
        zeros, ones, below = np.zeros((3, 256, 256))
        place = sums["node"].to_numpy() >> 8, sums["node"].to_numpy() & 0xFF
        zeros[place], ones[place], below[place] = (sums[c].to_numpy() for c in ("zeros", "ones", "below"))
        own = log_kt(zeros, ones)
        weighted = np.logaddexp(HALF + own, HALF + below)
        self.stop, self.one = np.exp(HALF + own - weighted), (ones + 0.5) / (ones + zeros + 1)
        self.seen = ones + zeros > 0
        zeros, ones, below = zeros.sum(0), ones.sum(0), weighted.sum(0)
        own = log_kt(zeros, ones)
        self.root_stop, self.root_one = np.exp(HALF + own - np.logaddexp(HALF + own, HALF + below)), (ones + 0.5) / (ones + zeros + 1)

    def log10(self, keys: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Log probability of the last byte of each key, given the mixture from depth 2 down for each of its bits."""
        near, byte = keys >> (8 * DEPTH), keys & 0xFF
        total = np.zeros(len(keys))
        for bit in range(8):
            node = 1 << bit | byte >> (8 - bit)
            stop, own = self.stop[near, node], self.one[near, node]
            one = np.where(np.isnan(mixed[bit]), own, stop * own + (1 - stop) * mixed[bit])
            stop, own = self.root_stop[node], self.root_one[node]
            one = np.where(self.seen[near, node], stop * own + (1 - stop) * one, own)
            total += np.log10(np.where(byte >> (7 - bit) & 1 == 1, one, 1 - one))
        return total


def _whole(batches) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.zeros((2, 0), np.int64), *(np.stack([c.to_numpy() for c in batch.columns]) for batch in batches)]
    keys, n = np.concatenate(parts, axis=1)
    order = np.argsort(keys)
    return keys[order], n[order].astype(float)


def byte_model(counts: DataFrame) -> DataFrame:
    """``(key, value)``: the log10 probability of every ``(key, n)``, where ``n`` is its count in training."""
    # Contexts that agree in their two nearest bytes lie in one partition; there are at most 2**16 such sets.
    dealt = counts.select("key", "n").repartition(F.shiftright("key", 8 * (DEPTH - 1)))

    def sums(batches):
        keys, n = _whole(batches)
        if len(keys):
            for level in branch(keys, n)[0]:
                node, at = np.unique(_parents(level.nodes), return_inverse=True)
                values = [np.bincount(at, x, len(node)) for x in (level.zeros, level.ones, level.log_weighted)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, *values)], names=["node", "zeros", "ones", "below"])

    parts = dealt.mapInArrow(sums, "node long, zeros double, ones double, below double")
    trunk = Trunk(parts.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas())

    def values(batches):
        keys, n = _whole(batches)
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(trunk.log10(keys, branch(keys, n)[1]))], names=["key", "value"])

    return dealt.mapInArrow(values, "key long, value double")


def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack record batches into compressed Arrow streams; streams of one ``block`` hold ``BLOCK`` bytes of text or a little more."""
    block, size = None, 0
    for part in text_blocks(batches):
        if block is None or size >= BLOCK:
            block, size = uuid.uuid4().int >> 65, 0
        size += pc.sum(pc.binary_length(part.column("text"))).as_py()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(part)
        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "texts"])


def unbundle(texts: Iterator[pa.Scalar]) -> Iterator[pa.RecordBatch]:
    """The record batches of some streams, cut into steps."""
    for stream in texts:
        yield from text_blocks(pa.ipc.open_stream(stream.as_buffer()), STEP)


def _requests(block: int, texts: Iterator[pa.Scalar]) -> pa.RecordBatch:
    """All keys of a block's texts, with their numbers in training texts."""
    keys, n = np.zeros(0, np.int64), np.zeros(0)
    waiting = []
    for part in chain(unbundle(texts), [None]):
        if part is not None:
            data, begins = utf8(part.column("text"))
            trains = 1.0 - part.column("held_out").to_numpy(zero_copy_only=False)
            waiting += [_tally(k, trains[owner]) for k, owner in (byte_keys(data, begins), word_keys(data, begins))]
        if part is None or len(waiting) >= 12:
            keys, n = _tally(*map(np.concatenate, zip((keys, n), *waiting, strict=True)))
            waiting = []
    order = np.argsort(keys)
    columns = [pa.array(keys[order]), pa.repeat(pa.scalar(block, pa.int64()), len(keys)), pa.array(n[order].astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, names=["key", "block", "n"])


def score_texts(docs: DataFrame, held_out_remainder: int = 1, folds: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` with two log10 probabilities of its text, whose letters A-Z count as a-z.

    Documents whose ``crc32`` of the id as text leaves ``held_out_remainder`` when divided by ``folds`` are held out; the others train both
    models. ``score`` is that of the context tree over bytes, with the end of the text. ``base_score`` is that of single words, each with half a count added.
    Further columns: ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (those that occur in training), ``train_tokens``
    and ``bits_per_byte``, the code length by ``score``, null for an empty text. A null id counts as empty text in the split.
    """
    texts = texts_of(docs, id_column, text_column)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == held_out_remainder
    texts = texts.select("doc_id", held_out.alias("held_out"), "text")
    blocks = store(texts.mapInArrow(bundle, "block long, texts binary"), "blocks")

    def ask(batches):
        rows = (row for batch in batches for row in zip(batch.column("block").to_pylist(), batch.column("texts"), strict=True))
        for block, run in groupby(rows, lambda row: row[0]):
            yield _requests(block, (texts for _, texts in run))

    asked = blocks.mapInArrow(ask, "key long, block long, n long").repartition("key")
    # The rows of a block may be read by two tasks, which then both ask for it.
    asked = store(asked.groupBy("key").agg(F.sum("n").alias("n"), F.collect_set("block").alias("blocks")), "asked")
    is_word = F.col("key") < 0
    tokens, kinds = asked.filter(is_word & (F.col("n") > 0)).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    values = store(byte_model(asked.filter(~is_word)), "values")
    answers = asked.filter(~is_word).join(values, "key").select("key", "value", "blocks").unionByName(
        asked.filter(is_word).select("key", F.col("n").cast("double").alias("value"), "blocks")
    )
    answers = answers.select(F.explode("blocks").alias("block"), "key", "value")
    least = tokens + 0.5 * (kinds + 1)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        places, value = pd.Index(answers["key"].to_numpy()), answers["value"].to_numpy()
        out = []
        for part in unbundle(table["texts"]):
            data, begins = utf8(part.column("text"))
            n = part.num_rows
            keys, owner = byte_keys(data, begins)
            total = np.bincount(owner, value[places.get_indexer(keys)], n)
            keys, owner = word_keys(data, begins)
            count = value[places.get_indexer(keys)]
            size = np.diff(begins)
            bits = np.where(size > 0, -total * math.log2(10) / np.maximum(size, 1), np.nan)
            columns = {
                "doc_id": part.column("doc_id"),
                "held_out": part.column("held_out"),
                "n_tokens": np.bincount(owner, minlength=n),
                "n_known": np.bincount(owner, count > 0, n).astype(np.int64),
                "train_tokens": np.full(n, int(tokens)),
                "base_score": np.bincount(owner, np.log10((count + 0.5) / least), n),
                "score": total,
                "bits_per_byte": pa.array(bits, from_pandas=True),
            }
            out.append(pa.table(columns))
        return pa.concat_tables(out)

    schema = schema_with(
        texts.schema["doc_id"].dataType,
        "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double",
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
