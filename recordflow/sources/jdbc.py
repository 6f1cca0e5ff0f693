"""Relational database sink: bulk-replace a table over JDBC.

Spark writes each partition over its own connection in batched INSERTs, so
the write scales with the number of tasks; ``num_connections`` caps how many
partitions write at once so the database is not flooded. The cap is applied by
a repartition, not a coalesce, so the work upstream of the write keeps its
full parallelism. With
``truncate=True`` the table is emptied and refilled, which keeps its
definition, grants and indexes; the database sees one replace per run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10000,
    num_connections: int = 8,
    truncate: bool = True,
) -> None:
    """Replace the rows of ``table`` at ``url`` with ``df``.

    ``properties`` carries the driver class and credentials (``driver``,
    ``user``, ``password``). Reading the table back returns the same rows:
    NULLs stay NULL and DECIMAL columns keep their scale when the target column
    is a DECIMAL of the same precision.
    """
    options = dict(properties or {})
    if df.rdd.getNumPartitions() > num_connections:
        df = df.repartition(num_connections)
    writer = (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .option("truncate", "true" if truncate else "false")
        .option("isolationLevel", "READ_COMMITTED")
        .mode("overwrite")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
