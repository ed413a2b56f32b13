"""Sinks: delimited files, keyed tables, key/value hashes and document indexes.

External stores are reached through *injected writers*: a factory called once
per task returns an object with the store's write method, so the library
never opens connections itself and tests can pass an in-memory stand-in.
Writes to keyed stores replace by key, so a retried task or a re-run leaves
the same store. Without a writer an export is stored as JSON lines in a new
folder below the session's work folder, from where a store can load it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir


class HashWriter(Protocol):
    def hset(self, name: str, field: str, value: str) -> None: ...


class DocumentWriter(Protocol):
    def index(self, index: str, doc_id: str | None, source: str) -> None: ...


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False) -> None:
    """Write delimited text; nulls become empty fields."""
    (df.write.mode("overwrite").option("sep", sep).option("header", str(header).lower())
     .option("nullValue", "").csv(path))


def write_hash(df: DataFrame, name: str, field: str, value: str,
               writer_factory: Callable[[], HashWriter] | None = None) -> None:
    """Store ``field -> value`` pairs in the hash ``name`` through an injected writer."""
    if writer_factory is None:
        df.select(field, value).write.json(f"{work_dir(df.sparkSession, 'hashes')}/{name}")
        return

    def push(rows):
        writer = writer_factory()
        for row in rows:
            writer.hset(name, row[field], row[value])
    df.select(field, value).foreachPartition(push)


def write_documents(df: DataFrame, index: str, source_col: str,
                    writer_factory: Callable[[], DocumentWriter] | None = None,
                    id_col: str | None = None) -> None:
    """Send JSON documents to an index: replaced by id when ``id_col`` is given, else appended."""
    cols = [source_col] + ([id_col] if id_col else [])
    if writer_factory is None:
        df.select(*cols).write.json(f"{work_dir(df.sparkSession, 'documents')}/{index}")
        return

    def push(rows):
        writer = writer_factory()
        for row in rows:
            writer.index(index, row[id_col] if id_col else None, row[source_col])
    df.select(*cols).foreachPartition(push)


def documents_without_nulls(df: DataFrame, id_col: str) -> DataFrame:
    """One JSON document per row keyed by ``id_col`` as text; null fields are left out."""
    return df.select(F.col(id_col).cast("string").alias("doc_id"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"}).alias("source"))


def upsert_keyed_table(spark: SparkSession, current: DataFrame | None, changes: DataFrame,
                       keys: Sequence[str], out_path: str) -> DataFrame:
    """Write a new version of a keyed table: rows of ``changes`` replace rows with the
    same key, other rows stay, unmatched changes are inserted.

    The new version goes to ``out_path`` (never the folder being read), so a
    failed write leaves the previous version intact and a re-run with the same
    changes produces the same table.
    """
    if current is None:
        merged = changes
    else:
        kept = current.join(changes.select(*keys), list(keys), "left_anti")
        merged = kept.unionByName(changes)
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def write_sharded(df: DataFrame, path: str, shard_cols: Sequence[str]) -> None:
    """Lay a table out in folders by shard columns so lookups read one shard."""
    df.write.mode("overwrite").partitionBy(*shard_cols).parquet(path)
