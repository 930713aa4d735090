"""Data checks: declared constraints, name collisions, feed health and row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.sources.feeds import strict_json

# Column length limits (characters) declared by the warehouse tables.
LENGTH_LIMITS = {
    "parkings": {"parking_id": 20, "name": 200, "source": 20, "type": 30, "address": 200, "city": 100},
    "availability_snapshots": {"parking_id": 20, "status": 30, "weather_desc": 100},
    "weather_snapshots": {"wind_direction": 20, "weather_description": 100},
}

# Columns declared NOT NULL.
NOT_NULL = {
    "parkings": ["parking_id", "name", "source"],
    "availability_snapshots": ["parking_id", "snapshot_time"],
    "weather_snapshots": ["scraped_at"],
}

LATE_SECONDS = 900


def constraint_violations(parkings: DataFrame, facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Every row breaking a primary key, NOT NULL, foreign key or length rule.

    Each table is read once: a row lists all the rules that it breaks.
    """
    known = parkings.where("parking_id is not null").groupBy("parking_id").agg(F.count(F.lit(1)).alias("_rows"))
    tables = {
        "parkings": (parkings.join(known, "parking_id", "left"), "parking_id", ("primary_key", F.col("_rows") > 1)),
        "availability_snapshots": (facts.join(known, "parking_id", "left"), "id", ("foreign_key", F.col("parking_id").isNotNull() & F.col("_rows").isNull())),
        "weather_snapshots": (weather, "id", None),
    }
    parts = []
    for table, (rows, key, key_rule) in tables.items():
        rules = [("not_null", c, F.col(c).isNull()) for c in NOT_NULL[table]]
        rules += [("length", c, F.char_length(c) > limit) for c, limit in LENGTH_LIMITS[table].items()]
        if key_rule:
            rules.append((key_rule[0], "parking_id", key_rule[1]))
        broken = F.array_compact(F.array(*[F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"))) for rule, c, test in rules]))
        parts.append(rows.select(F.lit(table).alias("table_name"), F.explode(broken).alias("b"), F.col(key).cast("string").alias("row_key")))
    return reduce(DataFrame.unionByName, parts).select("table_name", "b.rule", "b.column_name", "row_key").distinct()


def normalise_name(name) -> F.Column:
    """Outer white space removed, inner runs collapsed to one space, lower case; accents kept."""
    collapsed = F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.lower(collapsed)


def name_collisions(parkings: DataFrame) -> DataFrame:
    """Names held by several facilities once case and white space are ignored."""
    rows = parkings.filter(F.col("name").isNotNull()).select("parking_id", normalise_name(F.col("name")).alias("name_norm"))
    return (
        rows.filter(F.col("name_norm") != "")
        .groupBy("name_norm")
        .agg(F.count(F.lit(1)).alias("facilities"), F.array_sort(F.collect_list("parking_id")).alias("parking_ids"))
        .filter(F.col("facilities") >= 2)
    )


def feed_health(responses: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per network and feed dataset: responses, polls, repeats, failures, unparsable and late bodies."""
    late = (F.unix_micros("received_at") - F.unix_micros("cycle_ts")) > late_seconds * 1_000_000
    pages = responses.groupBy("network", "feed", "dataset", "cycle_ts", "page_offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("http_status") != 200).alias("non_ok"),
        F.count_if(strict_json("body").isNull()).alias("unparsable"),
        F.count_if(late).alias("late"),
    )
    polls = pages.groupBy("network", "feed", "dataset", "cycle_ts").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"),
        F.sum("non_ok").alias("non_ok"), F.sum("unparsable").alias("unparsable"), F.sum("late").alias("late"),
    )
    return polls.groupBy("network", "feed", "dataset").agg(
        F.sum("n").cast("long").alias("responses"),
        F.count(F.lit(1)).alias("polls"),
        F.sum("repeats").cast("long").alias("repeats"),
        F.sum("non_ok").cast("long").alias("non_ok"),
        F.sum("unparsable").cast("long").alias("unparsable"),
        F.sum("late").cast("long").alias("late"),
        F.min("cycle_ts").alias("first_cycle"),
        F.max("cycle_ts").alias("last_cycle"),
    )


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
