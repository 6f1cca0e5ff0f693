"""Bind positional CSV fields by each file's own header record.

Exports read without a header arrive as ``(file, record_no, col1..colN)``. Title
records sit above the header, and the header's field order differs between
files, so names are resolved per file: the header records form a small table
(one row per file) joined back to the data records on the file name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.missing import NULL_TOKENS, null_if_token
from recordflow.functions.names import strip_ws


def bind_by_header(
    records: DataFrame,
    file_col: str,
    line_col: str,
    header_line: int,
    positional: Sequence[str],
    wanted: Mapping[str, str],
    tokens: Sequence[str] | None = NULL_TOKENS,
    required: bool = False,
) -> DataFrame:
    """One row per record after ``header_line``: file, line and one column per ``wanted`` header.

    ``wanted`` maps header text (compared after stripping white space) to the
    output column name; a file without that header gives NULL, or fails the job if ``required``. Values equal to
    one of ``tokens`` become NULL.
    """
    headers = (
        records.filter(F.col(line_col) == header_line)
        .select(F.col(file_col), *[strip_ws(F.col(c)).alias(f"_h_{c}") for c in positional])
        .dropDuplicates([file_col])
    )
    data = records.filter(F.col(line_col) > header_line)
    joined = data.join(headers, [file_col], "inner")
    out = [F.col(file_col), F.col(line_col)]
    for header, name in wanted.items():
        value = F.coalesce(*[F.when(F.col(f"_h_{c}") == header, F.col(c)) for c in positional])
        if required:
            found = F.array_contains(F.array(*[F.coalesce(f"_h_{c}", F.lit("")) for c in positional]), header)
            missing = F.concat(F.col(file_col), F.lit(f": missing column {header}"))
            value = F.when(found, value).otherwise(F.raise_error(missing))
        if tokens is not None:
            value = null_if_token(value, tokens)
        out.append(value.alias(name))
    return joined.select(*out)
