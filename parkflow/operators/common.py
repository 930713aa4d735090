"""Small helpers shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.session import run_folder

DEFAULT_AS_OF = "2024-11-11 00:00:00"
DAY_SECONDS = 86_400


def ts_lit(value: str | _dt.datetime | None) -> Column | None:
    """A timestamp literal; strings are read in the session zone (UTC)."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value)
    return F.lit(value).cast("timestamp")


def hours_before(as_of: str | _dt.datetime, hours: float) -> Column:
    """``as_of - hours`` as a constant timestamp (folded by the optimizer)."""
    return ts_lit(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))


def time_bucket(ts: Column, seconds: int = DAY_SECONDS) -> Column:
    return F.floor(F.unix_seconds(ts) / seconds)


def count_true(c: Column) -> Column:
    """Rows where the flag is true; NULL counts as false."""
    return F.count_if(F.coalesce(c, F.lit(False)))


def sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it read back: computed once, without lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, order: list[Column], group_cols: tuple[str, ...] = (), name: str = "position") -> DataFrame:
    """Add a 1-based row position in ``order`` (within ``group_cols`` if given).

    A global ``row_number()`` would pull every row into one task. Instead the
    rows are range-partitioned on the ordering, numbered inside each partition
    and shifted by the row counts of the partitions before them; the per
    partition counts form a table of one row per partition. Positions inside a group are
    the global position minus the first global position of that group.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33))
    )
    # A second evaluation could draw other range bounds, so the numbers are stored.
    ranged = stored(ranged, "positions")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(_w_all_before()) - F.col("_n")).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn("_global", F.col("_offset") + F.col("_local") + 1)
    if group_cols:
        first = numbered.groupBy(*group_cols).agg(F.min("_global").alias("_first"))
        numbered = numbered.join(first, [numbered[c].eqNullSafe(first[c]) for c in group_cols]).drop(*[first[c] for c in group_cols])
        pos = F.col("_global") - F.col("_first") + 1
    else:
        pos = F.col("_global")
    return numbered.withColumn(name, pos.cast("int")).drop("_pid", "_local", "_offset", "_global", "_first", "_n")


def _w_all_before():
    from pyspark.sql import Window

    return Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
