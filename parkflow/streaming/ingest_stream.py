"""The poll cycle over landed responses as they arrive.

The responses of one network poll may come in different micro-batches, and late
polls after newer ones. ``PollLoader`` keeps what has landed of incomplete polls
and runs the poll cycle for each poll once, when its last expected response is
there. The result does not depend on how the input was split:

* a poll is loaded from the responses up to the one that completed it;
* what lands afterwards for a loaded poll is left out;
* the dimension and the published CSV files follow the polls' own times.

A micro-batch may run again after a failure. All sinks accept the same polls
twice, and a poll counts as loaded only after its sinks are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.operators.common import stored
from parkflow.plans.pipeline import HOME_NETWORK, run_cycle
from parkflow.sources.feeds import poll_completeness
from parkflow.sources.versioned import VersionedTable, append_parquet, path_exists
from parkflow.sources.warehouse_store import WarehouseStore

POLL = ["network", "cycle_ts"]
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("cycle_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("page_offset", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def read_response_stream(spark: SparkSession, source_dir: str, **options: str) -> DataFrame:
    """Landed responses as a stream of Parquet files; a later file holds later responses."""
    return spark.readStream.schema(RESPONSE_SCHEMA).options(**options).parquet(source_dir)


class PollLoader:
    """Loads complete polls into ``store`` and keeps the others below ``root`` until they are.

    Raw documents, the latest CSV files and the progress live below ``root`` too,
    which must be the same after a restart. Rows need a network and a poll time.
    """

    def __init__(self, store: WarehouseStore, coords: DataFrame, root: str, home_network: str = HOME_NETWORK):
        self.spark, self.store, self.coords = store.spark, store, coords
        self.root, self.home_network = root.rstrip("/"), home_network
        self.waiting = VersionedTable(self.spark, f"{self.root}/waiting_responses", keep=2)
        self.loaded = f"{self.root}/loaded_polls"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body over the responses of one micro-batch."""
        self._load(batch.select(*RESPONSE_SCHEMA.names), ended=False)

    def finish(self) -> None:
        """Declare the input ended: polls still waiting are loaded from what has landed."""
        self._load(self.spark.createDataFrame([], RESPONSE_SCHEMA), ended=True)

    def _not_loaded(self, responses: DataFrame) -> DataFrame:
        """Without the polls loaded before, of which only the time range at hand is read."""
        span = responses.agg(F.min("cycle_ts").alias("first"), F.max("cycle_ts").alias("last")).first()
        if span["first"] is None or not path_exists(self.spark, self.loaded):
            return responses
        done = self.spark.read.parquet(self.loaded).where(F.col("cycle_ts").between(F.lit(span["first"]), F.lit(span["last"])))
        return responses.join(done, POLL, "left_anti")

    def _load(self, landed: DataFrame, ended: bool) -> None:
        kept = self.waiting.read(RESPONSE_SCHEMA)
        landed = self._not_loaded(landed if kept is None else landed.unionByName(kept))
        parts = ["parks_by", "realtime_by", "topology_by", "weather_by"]
        last = F.when(F.col("complete"), F.greatest(*parts)).when(F.lit(ended), F.lit(2**63 - 1))
        ready = stored(poll_completeness(landed).select(*POLL, last.alias("_last")).where("_last is not null"), "ready-polls")
        if not ready.isEmpty():
            responses = stored(landed.join(ready, POLL).where("response_id <= _last").drop("_last"), "complete-responses")
            run_cycle(self.spark, responses, self.coords, self.store, self.root, self.home_network)
            # Before the next line: a poll must not leave the waiting ones until it counts as loaded.
            append_parquet(ready.select(*POLL), self.loaded)
        self.waiting.write(landed.join(ready, POLL, "left_anti"))
