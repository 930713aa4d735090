"""Helpers shared by the corpus operators: reading, storing, sampling, mapping texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.session import run_folder
from parkflow.sources.tables import read_table

HASH_RANGE = 1 << 20
# Up to so many ids (16 MB) go to every executor, to spare the texts a shuffle.
SENT_IDS = 2_000_000


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it read back.

    The lineage ends at the files, so a lost executor costs a re-read and the
    rows are computed once, however often they are used.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is among ``ids``; rows without an id stay."""
    gone = stored(ids.select("doc_id").distinct(), "removed-documents")
    if gone.count() <= SENT_IDS:
        gone = F.broadcast(gone)
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def key_remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key's text modulo ``divisor``: a split that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def balanced_sample(df: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``.

    One aggregation counts the labels; the sample itself is a filter, so no
    label's rows are gathered or sorted in one task.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        if value is not None:
            share = F.when(F.col(label) == F.lit(value), F.lit(per_label / n)).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(HASH_RANGE)) < share * HASH_RANGE)


def map_texts(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], list]],
    fields: list[tuple[str, T.DataType]],
    carry: list[str],
) -> DataFrame:
    """Append columns computed from whole rows in Arrow batches.

    ``make`` runs once per task and returns the function of one batch, so
    caches live as long as the task. ``carry`` names the input columns that
    are returned. Batches are kept small because single texts can be long.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    schema = T.StructType([df.schema[c] for c in carry] + [T.StructField(n, t) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(batch.schema.get_field_index(c)) for c in carry]
                yield pa.RecordBatch.from_arrays(columns + list(compute(batch)), names=schema.names)
        # The process lives on for later tasks, and the executor needs the room.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The batch's texts with null as the empty text."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(name)).to_pylist()]
