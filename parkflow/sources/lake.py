"""The raw lake: one JSON document per network, source and poll.

Lake tables have the shape ``object_key, size_bytes, modified_at, body``.
``read_lake`` builds that table from a folder (local, HDFS or object store);
``write_objects`` writes documents under exact keys from the executors.
Keys look like ``<network>/<source>/<source>_YYYYMMDD_HHMMSS.json`` (UTC).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions import timefmt
from parkflow.operators.common import hours_before
from parkflow.sources.files import file_store
from parkflow.sources.feeds import int_absent_zero, is_array, is_object, strict_json, vget, whole_number
from parkflow.sources.versioned import VersionedTable

SOURCES = ("citedia", "star", "weather")
POLL_SECONDS = 900


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` as ``object_key, size_bytes, modified_at, body``."""
    base = root.rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        F.substring_index(F.col("path"), base, -1).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )


def write_objects(objects: DataFrame, root: str) -> DataFrame:
    """Write each ``(object_key, body)`` row to ``<root>/<object_key>``; return key and size.

    Each task writes its own rows, so the write is distributed; a retried task
    rewrites the same bytes. The result is lazy: aggregate it to run the write.
    """
    import pandas as pd

    store = file_store(objects.sparkSession, root)

    def write(batches):
        fs, base = store.open()
        for pdf in batches:
            sizes = []
            for key, body in zip(pdf["object_key"], pdf["body"]):
                data = (body or "").encode("utf-8")
                path = f"{base}/{key}"
                fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(path) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"object_key": pdf["object_key"], "size_bytes": pd.Series(sizes, dtype="int64")})

    return objects.select("object_key", "body").mapInPandas(write, "object_key string, size_bytes long")


def run_write(written: DataFrame) -> dict:
    """Run a lazy write and return its object count and bytes (one aggregated row)."""
    row = written.agg(F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("bytes")).first()
    return {"objects": row["objects"], "bytes": row["bytes"]}


def object_key(network: Column, source: str, ts: Column) -> Column:
    return F.concat(network, F.lit(f"/{source}/{source}_"), timefmt.stamp(ts), F.lit(".json"))


def key_timestamps(lake: DataFrame) -> DataFrame:
    kt = timefmt.key_time(F.col("object_key"))
    return lake.select("object_key", kt.alias("key_time"), timefmt.stamp(kt).alias("stamp"))


def inventory(lake: DataFrame) -> DataFrame:
    """Key, size in Ko with one decimal, and modification minute; '—' when unknown."""
    dash = F.lit("—")
    size_text = F.concat(
        F.call_function("format_number", F.col("size_bytes").cast("double") / 1024.0, F.lit("0.0")), F.lit(" Ko")
    )
    return lake.select(
        F.col("object_key").alias("key"),
        F.when(F.col("size_bytes") == 0, dash).otherwise(size_text).alias("size"),
        F.coalesce(F.date_format("modified_at", "yyyy-MM-dd HH:mm"), dash).alias("modified"),
    )


def with_key_parts(lake: DataFrame) -> DataFrame:
    parts = F.split(F.col("object_key"), "/", 3)
    return lake.withColumns({
        "network": F.get(parts, 0),
        "source": F.get(parts, 1),
        "_has_prefix": F.size(parts) >= 3,
    })


def latest_documents(lake: DataFrame) -> DataFrame:
    """Per network and source, the object with the greatest key under ``<network>/<source>/``."""
    rows = with_key_parts(lake).filter(F.col("_has_prefix") & F.col("source").isin(*SOURCES))
    return rows.groupBy("network", "source").agg(
        F.max_by(F.struct("object_key", "body"), F.col("object_key").cast("binary")).alias("d")
    ).select("network", "source", "d.object_key", "d.body")


def preview(lake: DataFrame, keys: list[str] | None = None, n: int = 5) -> DataFrame:
    """First ``n`` elements of array documents, or the whole object document.

    Arrays and objects keep the text they have in the document, so that a
    number such as ``1.0`` stays as it is written.
    """
    rows = lake if keys is None else lake.filter(F.col("object_key").isin(list(keys)))
    v = strict_json("body")
    parsed = rows.select("object_key", "body", v.alias("v"))
    texts = F.from_json("body", "array<string>")
    arrays = parsed.filter(is_array(F.col("v"))).select(
        "object_key", F.posexplode(F.slice(F.arrays_zip(vget(F.col("v"), "$", "array<variant>").alias("e"), texts.alias("text")), 1, n)).alias("position", "p")
    ).select(
        "object_key", "position", F.lit(True).alias("is_array"),
        F.when(F.schema_of_variant("p.e").isin("STRING", "VOID"), F.to_json("p.e")).otherwise(F.col("p.text")).alias("item"),
    )
    objects = parsed.filter(is_object(F.col("v"))).select(
        "object_key", F.lit(0).alias("position"), F.lit(False).alias("is_array"), F.trim("body").alias("item")
    )
    return arrays.unionByName(objects)


def compact(lake: DataFrame, root: str) -> DataFrame:
    """Store all documents in a few columnar files; return them read back.

    The table below ``root`` is partitioned by ``store`` (``documents``, or
    ``quarantine`` for unusable ones), date of the key stamp and source. Each
    run publishes a complete new version, so a repeated run changes nothing.
    Files are evened out by size: small partitions share a task, and large ones
    are split.
    """
    parts = F.split(F.col("object_key"), "/", 3)
    source = F.when((F.size(parts) == 3) & F.get(parts, 1).isin(*SOURCES), F.get(parts, 1))
    doc = F.col("doc")
    right_type = F.when(F.col("source") == "citedia", is_array(doc)).otherwise(is_object(doc))
    problem = (
        F.when(F.col("source").isNull(), "source").when(F.col("key_time").isNull(), "time").when(doc.isNull(), "json").when(~right_type, "type")
    )
    judged = lake.select(
        "object_key", F.when(F.size(parts) > 1, F.get(parts, 0)).alias("network"), source.alias("source"),
        timefmt.key_time(F.col("object_key")).alias("key_time"), "body", strict_json("body").alias("doc"),
    ).withColumn("problem", problem).drop("doc")
    placed = judged.withColumns({
        "store": F.when(F.col("problem").isNull(), "documents").otherwise("quarantine"), "date": F.to_date("key_time")
    })
    layout = ("store", "date", "source")
    table = VersionedTable(lake.sparkSession, root).write(placed.hint("rebalance", *map(F.col, layout)), layout)
    return table.select("object_key", "network", "source", "key_time", "problem", "body")


def documents(lake: DataFrame, sources: tuple[str, ...] = SOURCES, keep_unusable: bool = False) -> DataFrame:
    """Stamped documents of the given sources: network, source, key_time, object_key, doc (variant).

    Documents that do not parse or have the wrong top-level type (centre:
    array; relay and weather: object) are dropped, or have a NULL ``doc`` with
    ``keep_unusable``. A filter on ``doc`` parses each body several times more,
    so callers that group the documents should filter afterwards.
    """
    rows = with_key_parts(lake).filter(F.col("_has_prefix") & F.col("source").isin(*sources))
    rows = rows.withColumn("key_time", timefmt.key_time(F.col("object_key"))).filter(F.col("key_time").isNotNull())
    # Of valid JSON, the first character tells the type.
    opening = F.when(F.col("source") == "citedia", "[").otherwise("{")
    right_type = F.startswith(F.ltrim("body", F.lit(" \t\r\n")), opening)
    rows = rows.select("network", "source", "key_time", "object_key", strict_json(F.when(right_type, F.col("body"))).alias("doc"))
    return rows if keep_unusable else rows.filter(F.col("doc").isNotNull())


def weather_history(lake: DataFrame, as_of: str | _dt.datetime, hours: float = 24) -> DataFrame:
    """Weather documents with key time at or after ``as_of - hours``, failed scrapes skipped."""
    docs = documents(lake, ("weather",)).filter(F.col("key_time") >= hours_before(as_of, hours))
    d = F.col("doc")
    failed = F.coalesce(vget(d, "$.scrape_error", "boolean"), F.lit(False))
    return docs.filter(~failed).select(
        "network",
        F.col("key_time").alias("scraped_at"),
        vget(d, "$.temperature_c", "double").alias("temperature_c"),
        whole_number(d, "$.humidity_pct").alias("humidity_pct"),
        vget(d, "$.wind_speed_kmh", "double").alias("wind_speed_kmh"),
        vget(d, "$.weather_description", "string").alias("weather_description"),
    )


def parking_history(lake: DataFrame, as_of: str | _dt.datetime, hours: float = 24) -> DataFrame:
    """Readings of both feeds from documents with key time at or after ``as_of - hours``."""
    docs = documents(lake, ("citedia", "star")).filter(F.col("key_time") >= hours_before(as_of, hours))
    centre = docs.filter(F.col("source") == "citedia").select(
        "network", "key_time", "source", F.explode(vget(F.col("doc"), "$", "array<variant>")).alias("e")
    ).filter(is_object(F.col("e"))).select(
        "network", F.col("key_time").alias("snapshot_time"), "source",
        vget(F.col("e"), "$.id", "string").alias("parking_id"),
        vget(F.col("e"), "$.name", "string").alias("name"),
        int_absent_zero(F.col("e"), "$.free").alias("free"),
        int_absent_zero(F.col("e"), "$.max").alias("max"),
    )
    relay = docs.filter(F.col("source") == "star").select(
        "network", "key_time", "source", F.explode(vget(F.col("doc"), "$.realtime", "array<variant>")).alias("e")
    ).select(
        "network", F.col("key_time").alias("snapshot_time"), "source",
        vget(F.col("e"), "$.idparc", "string").alias("parking_id"),
        vget(F.col("e"), "$.nom", "string").alias("name"),
        int_absent_zero(F.col("e"), "$.jrdinfosoliste").alias("free"),
        int_absent_zero(F.col("e"), "$.capacitesoliste").alias("max"),
    )
    return centre.unionByName(relay)


def poll_documents(lake: DataFrame, poll_seconds: int = POLL_SECONDS, sources: tuple[str, ...] = SOURCES) -> DataFrame:
    """One document per (network, poll, source): the greatest key of the poll's interval."""
    docs = documents(lake, sources, keep_unusable=True).withColumn(
        "cycle_ts", F.timestamp_seconds(F.floor(F.unix_seconds("key_time") / poll_seconds) * poll_seconds)
    )
    # True of every row. A join adds these conditions to one of its sides; stated here,
    # both sides have the same plan and share one pass over the documents.
    docs = docs.filter(F.col("network").isNotNull() & F.col("cycle_ts").isNotNull())
    usable_key = F.when(F.col("doc").isNotNull(), F.col("object_key").cast("binary"))
    return docs.groupBy("network", "cycle_ts", "source").agg(F.max_by("doc", usable_key).alias("doc")).filter(F.col("doc").isNotNull())


def snapshot_inputs(lake: DataFrame, poll_seconds: int = POLL_SECONDS) -> dict[str, DataFrame]:
    """The four inputs of the unified snapshot, rebuilt from lake documents."""
    centre_docs, star, weather_docs = (poll_documents(lake, poll_seconds, (source,)) for source in SOURCES)
    d = F.col("doc")
    centre = centre_docs.select(
        "network", "cycle_ts", F.posexplode(vget(d, "$", "array<variant>")).alias("position", "item")
    ).filter(is_object(F.col("item"))).select(
        "network", "cycle_ts", "position",
        vget(F.col("item"), "$.id", "string").alias("id"),
        vget(F.col("item"), "$.name", "string").alias("name"),
        vget(F.col("item"), "$.status", "string").alias("status"),
        int_absent_zero(F.col("item"), "$.max").alias("max"),
        int_absent_zero(F.col("item"), "$.free").alias("free"),
    )
    realtime = star.select("network", "cycle_ts", F.explode(vget(d, "$.realtime", "array<variant>")).alias("item"))
    topology = star.select("network", "cycle_ts", F.explode(vget(d, "$.topology", "array<variant>")).alias("item")).withColumn(
        "idparc", vget(F.col("item"), "$.idparc", "string")
    )
    failed = F.coalesce(vget(d, "$.scrape_error", "boolean"), F.lit(False))

    def field(path: str, type_: str) -> Column:
        return F.when(~failed, vget(d, path, type_))

    weather = weather_docs.select(
        "network", "cycle_ts",
        field("$.temperature_c", "double").alias("temperature_c"),
        F.when(~failed, whole_number(d, "$.humidity_pct")).alias("humidity_pct"),
        field("$.wind_speed_kmh", "double").alias("wind_speed_kmh"),
        field("$.wind_direction", "string").alias("wind_direction"),
        field("$.weather_description", "string").alias("weather_description"),
        failed.alias("scrape_error"),
    )
    return {"centre": centre, "realtime": realtime, "topology": topology, "weather": weather}
