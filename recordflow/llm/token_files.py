"""Binary files of token ids with fast access to single documents.

Id arrays of short documents compress badly alone. So a shared zstandard dictionary is trained on
serialised arrays, and every document is compressed by itself with it. A reader that wants one
document seeks to its frame and unpacks nothing else.

A file holds, in this order:

* ``MAGIC``;
* one zstandard frame per document: its ids as little-endian unsigned integers of ``width`` bytes;
* the index, an Arrow stream with ``doc_id``, ``offset`` and ``size`` of the frame and ``n_ids`` per document;
* the footer: position and size of the index, ``width``, and the SHA-256 of the dictionary, which
  lies beside the files as ``<sha256>.zdict``.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.llm.tables import schema_with, store, text_blocks, texts_of
from recordflow.llm.tokens import token_counter
from recordflow.session import run_folder

MAGIC = b"TOKENIDS"
FOOTER = "<QQB32s"
DICTIONARY_BYTES = 64_000
# Documents whose ids train the dictionary. It only makes files smaller; any other one would do.
SAMPLE = 400


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary for arrays like the samples; the samples themselves if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        raw = b"".join(samples)[-DICTIONARY_BYTES:] or bytes(8)
        return zstandard.ZstdCompressionDict(raw.rjust(8, b"\0"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class TokenFile:
    """Reader of one file; ``dictionary`` holds the bytes of its dictionary file."""

    def __init__(self, path: str, dictionary: bytes | None = None):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        end = self.file.size()
        at, size, self.width, digest = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), end - struct.calcsize(FOOTER)))
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"not a file of token ids: {path}")
        if dictionary is None:
            with files.open_input_stream(f"{name.rpartition('/')[0]}/{digest.hex()}.zdict") as stream:
                dictionary = stream.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError("the file was written with another dictionary")
        self.index = pa.ipc.open_stream(self.file.read_at(size, at)).read_all()
        self.offsets, self.sizes = self.index["offset"].to_numpy(), self.index["size"].to_numpy()
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def __len__(self) -> int:
        return self.index.num_rows

    def __getitem__(self, document: int) -> np.ndarray:
        frame = self.file.read_at(int(self.sizes[document]), int(self.offsets[document]))
        return np.frombuffer(self.unpack(frame), f"<u{self.width}")

    def close(self) -> None:
        self.file.close()


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write the ids of all documents in ascending order of their id; one row per file.

    Each document is its token ids, without added special tokens, and ``end_id``. Null ids come first; a null text is ``end_id`` alone. Columns:
    ``path``, ``first`` (least id in the file), ``n_documents``, ``n_ids``. A task that is repeated writes a new file, and only files
    in the result belong to the collection.
    """
    texts = texts_of(docs, id_column, text_column)
    files, base = fs.FileSystem.from_uri(folder)
    files.create_dir(base)

    def serialised(texts: list[str], counter) -> list[bytes]:
        kind = np.uint16 if counter.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        end = np.array([end_id], kind)
        return [np.concatenate([ids.astype(kind), end]).tobytes() for ids in counter.encode(texts)]

    # Ids are hashed and ordered without their texts, so few texts come to the driver.
    place = F.xxhash64("doc_id")
    last = texts.select(place.alias("place")).orderBy("place").limit(SAMPLE).agg(F.max("place")).first()[0]
    sample = [r["text"] for r in texts.filter(place <= F.lit(last)).select("text").limit(SAMPLE).collect()]
    dictionary = train_dictionary(serialised(sample, token_counter(tokenizer_file))).as_bytes()
    digest = hashlib.sha256(dictionary).digest()
    with files.open_output_stream(f"{base}/{digest.hex()}.zdict") as stream:
        stream.write(dictionary)
    id_type = texts.schema["doc_id"].dataType

    def write(batches: Iterator[pa.RecordBatch]):
        counter = token_counter(tokenizer_file)
        width = 2 if counter.tokenizer.get_vocab_size() <= 1 << 16 else 4
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        name = f"{uuid.uuid4().hex}.ids"
        ids, sizes, counts = [], [], []
        out = None
        for block in text_blocks(batches):
            if out is None:
                where, inside = fs.FileSystem.from_uri(folder)
                out = where.open_output_stream(f"{inside}/{name}")
                out.write(MAGIC)
            arrays = serialised(block.column("text").to_pylist(), counter)
            frames = [pack(a) for a in arrays]
            out.write(b"".join(frames))
            ids.append(block.column("doc_id"))
            sizes += map(len, frames)
            counts += [len(a) // width for a in arrays]
        if out is None:
            return
        size = np.array(sizes, np.int64)
        ids = pa.chunked_array(ids).combine_chunks()
        offset = len(MAGIC) + np.cumsum(size) - size
        index = pa.table({"doc_id": ids, "offset": offset, "size": size, "n_ids": np.array(counts, np.int64)})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        packed = sink.getvalue()
        out.write(packed)
        out.write(struct.pack(FOOTER, len(MAGIC) + int(size.sum()), packed.size, width, digest))
        out.close()
        yield pa.RecordBatch.from_arrays(
            [ids[:1], pa.array([f"{folder}/{name}"]), pa.array([len(ids)]), pa.array([sum(counts)])],
            names=["first", "path", "n_documents", "n_ids"],
        )

    schema = T.StructType([T.StructField("first", id_type), *T.StructType.fromDDL("path string, n_documents long, n_ids long").fields])
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store(ordered.mapInArrow(write, schema), "token_files")


def read_token_files(files: DataFrame, id_type: T.DataType) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the files that ``write_token_files`` returned.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is taken over the ids as little-endian unsigned 32-bit integers.
    """
    # One row per file, so the running total is a small step.
    before = Window.orderBy(F.asc_nulls_first("first")).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches):
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True):
                file = TokenFile(path)
                checks = [zlib.crc32(file[k].astype("<u4").tobytes()) for k in range(len(file))]
                file.close()
                counts = file.index["n_ids"].to_numpy()
                starts = start + np.cumsum(counts) - counts
                ids = file.index["doc_id"].combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(starts), pa.array(counts), pa.array(checks, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    spread = placed.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, schema_with(id_type, "start long, n_tokens long, ids_crc32 long"))


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files in the session's shared work folder."""
    return run_folder(docs.sparkSession, "token_ids")
