"""Which fields the providers' records carry, and with which types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.operators.common import stored
from parkflow.sources.feeds import first_response, is_object, strict_json, vget

SERIES = ["network", "feed", "dataset"]


def _type_name(v: Column) -> Column:
    """JSON type of a value; NULL for a JSON null."""
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "VOID", None).when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").otherwise("number")
    )


def feed_records(responses: DataFrame) -> DataFrame:
    """``network, feed, dataset, day, record`` of every record in the first landing of each page."""
    first = first_response(
        responses.select(*SERIES, "cycle_ts", "page_offset", "response_id", "body"), [*SERIES, "cycle_ts", "page_offset"]
    ).select(*SERIES, F.to_date("cycle_ts").alias("day"), strict_json("body").alias("v"))
    v, feed = F.col("v"), F.col("feed")
    listed = F.when(feed == "citedia", vget(v, "$.parks", "array<variant>")).when(feed == "star", vget(v, "$.results", "array<variant>")).when(
        feed == "wttr", vget(v, "$.current_condition", "array<variant>")
    ).when(feed == "open_meteo", F.array(vget(v, "$.current", "variant")))
    return first.select(*SERIES, "day", F.explode(listed).alias("record")).where(is_object(F.col("record")))


def field_drift(responses: DataFrame) -> DataFrame:
    """Per series and day, each field's presence, nulls and types; vanished fields still show.

    Nested objects are opened one depth at a time, with as many rounds as the
    records are deep; their fields are named ``parent.child``. Each round
    stores only the objects that the next one opens.
    """
    records = feed_records(responses)
    groups = [*SERIES, "day"]
    totals = records.groupBy(*groups).agg(F.count(F.lit(1)).alias("records"))
    level, found = records.withColumn("prefix", F.lit("")), None
    while True:
        fields = level.select(*groups, "prefix", F.explode(vget(F.col("record"), "$", "map<string,variant>")).alias("key", "value")).select(
            *groups, F.concat("prefix", "key").alias("field"), "value"
        )
        counted = fields.select(*groups, "field", _type_name(F.col("value")).alias("type")).groupBy(*groups, "field").agg(
            F.count(F.lit(1)).alias("present"), F.count_if(F.col("type").isNull()).alias("nulls"), F.sort_array(F.collect_set("type")).alias("types")
        )
        found = counted if found is None else found.unionByName(counted)
        nested = fields.where(is_object(F.col("value"))).select(*groups, F.col("value").alias("record"), F.concat("field", F.lit(".")).alias("prefix"))
        level = stored(nested, "nested-records")
        if level.isEmpty():
            break
    found = stored(found, "fields")
    grid = totals.join(found.select(*SERIES, "field").distinct(), SERIES)
    none = F.lit(0).cast("long")
    return grid.join(found, [*groups, "field"], "left").select(
        *groups, "field", "records", F.coalesce("present", none).alias("present"), F.coalesce("nulls", none).alias("nulls"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
    )
