"""Ordered source fallback: the first source that can be read and is not empty wins.

Sources are never mixed. Each candidate is a zero-argument loader; a loader
that raises or returns no rows passes the turn to the next. When none has
rows the result is an empty frame with the declared columns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` by name, cast to its types; other columns dropped."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def first_available(spark: SparkSession, loaders: list[tuple[str, Callable[[], DataFrame]]], schema: T.StructType) -> DataFrame:
    """Rows of the first loader that succeeds with at least one row, tagged with ``origin``."""
    out_schema = T.StructType(schema.fields + [T.StructField("origin", T.StringType())])
    for origin, loader in loaders:
        try:
            rows = conform(loader(), schema)
            if not rows.isEmpty():
                return rows.withColumn("origin", F.lit(origin))
        except Exception as exc:  # an unreadable source passes the turn to the next one
            log.warning("source %s unavailable: %s", origin, exc)
    return spark.createDataFrame([], out_schema)
