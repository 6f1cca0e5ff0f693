"""Token counts of documents without token ids.

Most words of a collection repeat. A task splits its documents into pre-tokens, counts
the pieces of every distinct pre-token once, joins these counts to the documents' pre-token
frequencies and sums. Nothing is shuffled, and no list of ids is made.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.tables import schema_with, text_blocks, texts_of
from recordflow.llm.tokens import token_counter


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per row of ``docs``.

    ``n_tokens`` leaves out begin and end tokens; ``over_limit`` tells whether it exceeds ``limit``.
    An empty or null text has no tokens.
    """
    texts = texts_of(docs, id_column, text_column)

    def count(batches):
        counter = token_counter(tokenizer_file)
        for block in text_blocks(batches):
            texts = block.column("text")
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.counts(texts.to_pylist()))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    counted = texts.mapInArrow(count, schema_with(texts.schema["doc_id"].dataType, "n_bytes long, n_tokens long"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
