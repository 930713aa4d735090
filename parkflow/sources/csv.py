"""The latest-snapshot CSV: one file per network with a header, read back with a declared schema.

Options are chosen so that a write and a read give back the same rows:
white space is never trimmed, NULL is written as ``\\N`` and the empty
string as a quoted empty field, text may span lines, and timestamps keep microseconds.
A text that itself reads ``\\N`` gets one more backslash in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.operators.snapshot import UNIFIED_COLUMNS, UNIFIED_DDL

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


TEXTS = [f.split()[0] for f in UNIFIED_DDL.split(", ") if f.endswith(" string") and not f.startswith("network ")]


def _rewritten(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return df.withColumns({c: F.regexp_replace(c, pattern, replacement) for c in TEXTS})


def write_latest_csv(latest: DataFrame, path: str) -> None:
    """Replace each network's CSV with its newest poll (other networks' files stay)."""
    (
        _rewritten(latest.select(*UNIFIED_COLUMNS), r"^(\\+N)\z", r"\\$1")
        .repartition("network")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("network")
        .csv(path)
    )


def read_latest_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every network's latest snapshot, typed by the declared schema (no inference)."""
    rows = spark.read.schema(UNIFIED_DDL).options(**CSV_OPTIONS).csv(path)
    return _rewritten(rows, r"^\\(\\+N)\z", "$1").select(*UNIFIED_COLUMNS)
