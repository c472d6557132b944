"""Writing results into tables: append by column name, and batched JDBC inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_by_name(rows: DataFrame, table_path: str, columns: Sequence[str], schema: str) -> None:
    """Append ``rows`` to the Parquet table at ``table_path``, matched by column name.

    Columns of the table missing from ``rows`` are written as NULL; existing
    files are never rewritten (append adds new files only).
    """
    names = [f.split()[0] for f in schema.split(",")]
    types = dict(f.strip().split() for f in schema.split(","))
    aligned = rows.select(
        *[(F.col(c) if c in columns else F.lit(None)).cast(types[c]).alias(c) for c in names]
    )
    aligned.write.mode("append").parquet(table_path)


def write_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Insert ``rows`` into an existing database table in batches of ``batch_size``.

    Each task opens its own connection and sends its rows in batched INSERT
    statements; the number of partitions bounds the number of connections.
    """
    (
        rows.write.mode("append")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )
