"""Where the warehouse tables live while jobs load into them.

A store starts from a folder of Parquet tables (read-only) and keeps every
change below its own root: new dimension versions, appended fact and weather
files, and quarantined rows. Reads combine the base table with the appends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.sources.tables import FACT_SCHEMA, PARKINGS_SCHEMA, WEATHER_SCHEMA, read_table
from parkflow.sources.versioned import VersionedTable, list_children, path_exists


class WarehouseStore:
    def __init__(self, spark: SparkSession, base_dir: str | None, root: str):
        self.spark = spark
        self.base_dir = base_dir
        self.root = root.rstrip("/")
        self._dimension = VersionedTable(spark, f"{self.root}/parkings", keep=2)
        self._changes = VersionedTable(spark, f"{self.root}/facility_changes", keep=2)

    def _base(self, name: str, schema) -> DataFrame:
        if self.base_dir is None:
            return self.spark.createDataFrame([], schema)
        return read_table(self.spark, self.base_dir, name)

    def _appended(self, name: str, schema) -> DataFrame | None:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)

    def first_parkings(self) -> DataFrame:
        """The dimension before anything was loaded into this store."""
        return self._base("parkings", PARKINGS_SCHEMA)

    def parkings(self) -> DataFrame:
        latest = self._dimension.read(PARKINGS_SCHEMA)
        return latest if latest is not None else self.first_parkings()

    def facility_changes(self) -> DataFrame | None:
        """What all polls loaded so far say of each facility."""
        return self._changes.read()

    def write_facility_changes(self, changes: DataFrame) -> DataFrame:
        return self._changes.write(changes)

    def facts(self) -> DataFrame:
        base = self._base("availability_snapshots", FACT_SCHEMA)
        extra = self._appended("availability_snapshots", FACT_SCHEMA)
        return base if extra is None else base.unionByName(extra)

    def weather(self) -> DataFrame:
        base = self._base("weather_snapshots", WEATHER_SCHEMA)
        extra = self._appended("weather_snapshots", WEATHER_SCHEMA)
        return base if extra is None else base.unionByName(extra)

    def write_parkings(self, dimension: DataFrame) -> DataFrame:
        return self._dimension.write(dimension.select(*[f.name for f in PARKINGS_SCHEMA.fields]))

    def _last_id(self, name: str, schema) -> int:
        """The greatest id in use, read from the newest batch that has rows, else from the base table."""
        batches = [self.spark.read.schema(schema).parquet(f"{self.root}/{name}/{b}") for b in reversed(list_children(self.spark, f"{self.root}/{name}"))]
        for table in [*batches, self._base(name, schema)]:
            top = table.agg(F.max("id")).first()[0]
            if top is not None:
                return int(top)
        return 0

    def append(self, name: str, rows: DataFrame, schema) -> DataFrame:
        """Append ``rows`` with fresh load-sequence ids; return the appended rows as stored."""
        start = self._last_id(name, schema)
        path = f"{self.root}/{name}/batch-{start:020d}-{uuid.uuid4().hex[:8]}"
        with_id = rows.withColumn("id", F.monotonically_increasing_id() + F.lit(start + 1))
        with_id.select(*schema.names).write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def append_facts(self, rows: DataFrame) -> DataFrame:
        return self.append("availability_snapshots", rows, FACT_SCHEMA)

    def append_weather(self, rows: DataFrame) -> DataFrame:
        return self.append("weather_snapshots", rows, WEATHER_SCHEMA)

    def appended_facts(self) -> DataFrame:
        """All facts that were loaded into this store, without those of the base table."""
        extra = self._appended("availability_snapshots", FACT_SCHEMA)
        return self.spark.createDataFrame([], FACT_SCHEMA) if extra is None else extra

    def quarantine(self, rows: DataFrame, tag: str) -> None:
        """Add rows that are not in quarantine yet."""
        path = f"{self.root}/quarantine/{tag}"
        if path_exists(self.spark, path):
            rows = rows.subtract(self.spark.read.schema(rows.schema).parquet(path))
        rows.distinct().write.mode("append").parquet(path)
