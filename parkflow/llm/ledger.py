"""Token totals kept current by signed changes instead of recounting.

Each batch of changes is reduced to one row per source, language and tokenizer
version and stored under its batch id. Totals are the sums of these rows, so a
batch counts once however often it is committed or retried: a repeated commit
finds the finished batch and writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.sources.versioned import list_children, path_exists

KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Sum changes to one row per key.

    ``changes`` has ``change`` (``insert``, ``delete`` or ``revise``), the keys,
    ``n_tokens`` and, for revisions, ``old_tokens``. Null keys form their own
    group, null counts are 0, and any other change counts for nothing.
    """
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).otherwise(0)
    tokens, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    moved = F.when(F.col("change") == "revise", tokens - old).otherwise(sign * tokens)
    return changes.groupBy(*KEYS).agg(F.sum(sign).cast("long").alias("documents"), F.sum(moved).cast("long").alias("tokens"))


class TokenLedger:
    """A folder of committed batches: ``<root>/<batch id>/<attempt>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _finished(self, batch_id: str) -> str | None:
        """The batch's first complete attempt; all complete attempts hold the same rows."""
        for attempt in list_children(self.spark, f"{self.root}/{batch_id}"):
            path = f"{self.root}/{batch_id}/{attempt}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Store a batch's deltas; False if this batch was committed before."""
        if self._finished(batch_id):
            return False
        signed_deltas(changes).write.parquet(f"{self.root}/{batch_id}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; emptied groups are left out."""
        paths = [p for b in list_children(self.spark, self.root) if (p := self._finished(b))]
        if not paths:
            return self.spark.createDataFrame([], DELTAS)
        rows = self.spark.read.schema(DELTAS).parquet(*paths)
        sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))
