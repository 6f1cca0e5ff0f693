"""Missing-value spellings found in record exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that exports use for "no value"; each is read as NULL.
NULL_TOKENS = ("", "N/A", "n/a", "NA", "NULL", "null", "nan", "#N/A")

# The wider set that pandas' CSV reader treats as missing by default.
PANDAS_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def null_if_token(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the value is NULL or one of ``tokens``; the value unchanged otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def is_missing(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the value is NULL or one of ``tokens``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(list(tokens))


def clear_tokens(df: DataFrame, cols: Iterable[str], tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Replace missing-value spellings by NULL in ``cols``, in one projection."""
    cols = set(cols)
    return df.select(*[null_if_token(c, tokens).alias(c) if c in cols else F.col(c) for c in df.columns])


def blank_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn the empty string into NULL (no trimming) in every string column or in ``cols``."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return clear_tokens(df, cols, ("",))
