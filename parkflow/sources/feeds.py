"""Decoding of landed feed responses (one row per HTTP response page).

Bodies are parsed once into ``variant`` values. A variant path that is
missing gives SQL NULL while a JSON ``null`` gives a variant null, which is
how "absent" and "explicit null" keep their different meanings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.functions.rounding import round_binary_half_even
from parkflow.functions.weather import weather_code_label

PAGE_SIZE = 100


def vget(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def strict_json(body: Column | str) -> Column:
    """The body's one JSON value, or NULL if it is not valid JSON as a whole.

    The parser stops after the first complete value. Inside an array that a
    marker closes, text after the value is a syntax error or adds elements.
    """
    text = F.col(body) if isinstance(body, str) else body
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of body"]')))
    whole = (vget(parsed, "$[1]", "string") == "end of body") & vget(parsed, "$[2]", "variant").isNull()
    return F.when(whole, vget(parsed, "$[0]", "variant"))


def present(v: Column, path: str) -> Column:
    """The key exists (its value may be JSON null)."""
    return vget(v, path, "variant").isNotNull()


def json_null(v: Column, path: str) -> Column:
    return F.coalesce(F.is_variant_null(vget(v, path, "variant")), F.lit(False))


def number(v: Column, path: str) -> Column:
    """Finite number, also when written as text; anything else is NULL."""
    x = vget(v, path, "double")
    return F.when(F.abs(x) < float("inf"), x)


def whole_number(v: Column, path: str) -> Column:
    """Number without its fraction; NULL if it is none or beyond the integer range."""
    return number(v, path).try_cast("int")


def int_absent_zero(v: Column, path: str) -> Column:
    """Integer field: absent is 0, JSON null stays NULL."""
    return F.when(~present(v, path), F.lit(0)).otherwise(whole_number(v, path))


def int_or_zero(v: Column, path: str) -> Column:
    """Integer field: absent or null is 0."""
    return F.coalesce(whole_number(v, path), F.lit(0))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def first_response(responses: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one response per ``keys``: the one landed first (smallest ``response_id``)."""
    others = [c for c in responses.columns if c not in keys]
    return responses.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col("response_id")).alias("_r")).select(*keys, "_r.*")


def centre_items(responses: DataFrame) -> DataFrame:
    """One row per object element of ``parks`` of each poll's centre response.

    Columns: network, cycle_ts, position, id, name, status, max, free, fetched_at.
    """
    polls = first_response(
        responses.filter((F.col("feed") == "citedia") & (F.col("dataset") == "parks")), ["network", "cycle_ts"]
    )
    parks = polls.select("network", "cycle_ts", vget(strict_json("body"), "$.parks", "array<variant>").alias("parks"))
    items = parks.select("network", "cycle_ts", F.posexplode("parks").alias("position", "item")).filter(is_object(F.col("item")))
    item = F.col("item")
    return items.select(
        "network", "cycle_ts", "position",
        vget(item, "$.id", "string").alias("id"),
        vget(item, "$.parkInformation.name", "string").alias("name"),
        vget(item, "$.parkInformation.status", "string").alias("status"),
        int_absent_zero(item, "$.parkInformation.max").alias("max"),
        int_absent_zero(item, "$.parkInformation.free").alias("free"),
        F.col("cycle_ts").alias("fetched_at"),
    )


def relay_records(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Realtime and topology records of each poll, pages concatenated in offset order.

    Pages are taken up to and including the first short page (fewer than
    ``page_size`` records); a body without ``results`` counts as an empty
    short page. Columns: network, cycle_ts, dataset, position, idparc, item
    (variant), record (JSON text).
    """
    keys = ["network", "cycle_ts", "dataset", "page_offset"]
    pages = first_response(
        responses.filter((F.col("feed") == "star") & F.col("dataset").isin("realtime", "topology")), keys
    ).select(*keys, vget(strict_json("body"), "$.results", "array<variant>").alias("results"))
    pages = pages.withColumn("n", F.coalesce(F.size("results"), F.lit(0)))
    poll = Window.partitionBy("network", "cycle_ts", "dataset")
    cut = F.min(F.when(F.col("n") < page_size, F.col("page_offset"))).over(poll)
    taken = pages.withColumn("_cut", cut).filter(F.col("_cut").isNull() | (F.col("page_offset") <= F.col("_cut")))
    before = F.coalesce(
        F.sum("n").over(poll.orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    taken = taken.withColumn("_base", before)
    recs = taken.select(
        "network", "cycle_ts", "dataset", "_base", F.posexplode("results").alias("_pos", "item")
    )
    return recs.select(
        "network", "cycle_ts", "dataset",
        (F.col("_base") + F.col("_pos")).cast("int").alias("position"),
        vget(F.col("item"), "$.idparc", "string").alias("idparc"),
        "item",
        F.to_json(F.col("item")).alias("record"),
    )


def _primary_reading(v: Column, status: Column) -> Column:
    cur = vget(v, "$.current", "variant")
    t, w = number(cur, "$.temperature_2m"), number(cur, "$.wind_speed_10m")
    h, d, c = (whole_number(cur, f"$.{name}") for name in ("relative_humidity_2m", "wind_direction_10m", "weather_code"))
    d_ok = ~present(cur, "$.wind_direction_10m") | d.isNotNull()
    c_ok = ~present(cur, "$.weather_code") | c.isNotNull()
    valid = (status == 200) & is_object(cur) & t.isNotNull() & h.isNotNull() & w.isNotNull() & d_ok & c_ok
    reading = F.struct(
        round_binary_half_even(t, 1).alias("temperature_c"),
        h.alias("humidity_pct"),
        round_binary_half_even(w, 1).alias("wind_speed_kmh"),
        F.concat(F.coalesce(d, F.lit(0)).cast("string"), F.lit("°")).alias("wind_direction"),
        weather_code_label(F.coalesce(c, F.lit(0))).alias("weather_description"),
    )
    return F.when(F.coalesce(valid, F.lit(False)), reading)


def _number_or_zero(v: Column, path: str) -> tuple[Column, Column]:
    """(value, ok): absent, null or '' is 0.0; anything else must parse as a number."""
    raw = vget(v, path, "string")
    empty = raw.isNull() | (raw == "")
    num = number(v, path)
    return F.when(empty, F.lit(0.0)).otherwise(num), empty | num.isNotNull()


def _fallback_reading(v: Column, status: Column) -> Column:
    conds = vget(v, "$.current_condition", "array<variant>")
    cc = F.get(conds, 0)
    t, t_ok = _number_or_zero(cc, "$.temp_C")
    w, w_ok = _number_or_zero(cc, "$.windspeedKmph")
    h_raw = vget(cc, "$.humidity", "string")
    h = whole_number(cc, "$.humidity")
    h_ok = h_raw.isNull() | h.isNotNull()
    desc = vget(cc, "$.weatherDesc[0].value", "string")
    valid = (status == 200) & (F.coalesce(F.size(conds), F.lit(0)) > 0) & is_object(cc) & t_ok & w_ok & h_ok
    reading = F.struct(
        t.alias("temperature_c"),
        F.when(number(cc, "$.humidity") != 0, h).alias("humidity_pct"),
        w.alias("wind_speed_kmh"),
        vget(cc, "$.winddir16Point", "string").alias("wind_direction"),
        F.nullif(desc, F.lit("")).alias("weather_description"),
    )
    return F.when(F.coalesce(valid, F.lit(False)), reading)


WEATHER_FIELDS = ["temperature_c", "humidity_pct", "wind_speed_kmh", "wind_direction", "weather_description"]


def weather_readings(responses: DataFrame) -> DataFrame:
    """One reading per network poll: primary provider, else fallback, else a flagged failure.

    Columns: network, cycle_ts, scrape_error and the five weather fields.
    """
    polls = responses.select("network", "cycle_ts").distinct()
    primary = first_response(responses.filter(F.col("feed") == "open_meteo"), ["network", "cycle_ts"]).select(
        "network", "cycle_ts", _primary_reading(strict_json("body"), F.col("http_status")).alias("p")
    )
    fallback = first_response(responses.filter(F.col("feed") == "wttr"), ["network", "cycle_ts"]).select(
        "network", "cycle_ts", _fallback_reading(strict_json("body"), F.col("http_status")).alias("f")
    )
    joined = polls.join(primary, ["network", "cycle_ts"], "left").join(fallback, ["network", "cycle_ts"], "left")
    chosen = F.coalesce(F.col("p"), F.col("f"))
    return joined.select(
        "network", "cycle_ts", chosen.isNull().alias("scrape_error"),
        *[chosen[c].alias(c) for c in WEATHER_FIELDS],
    )


def poll_completeness(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Per network poll, the response whose landing completed each part of it.

    Relay datasets are complete with an unbroken run of pages up to the first
    short one; weather with a valid primary response, or with an invalid one
    and a fallback response. Only the narrow outcome of parsing is shuffled.
    """
    body, offset, landing = strict_json("body"), F.col("page_offset"), F.col("landing")
    results = F.coalesce(F.size(vget(body, "$.results", "array<variant>")), F.lit(0))
    page = ["network", "cycle_ts", "feed", "dataset", "page_offset"]
    read = responses.select(
        *page,
        F.struct("response_id", "received_at").alias("landing"),
        F.when(F.col("feed") == "star", results < page_size).alias("short"),
        F.when(F.col("feed") == "open_meteo", _primary_reading(body, F.col("http_status")).isNotNull()).alias("usable"),
    )
    pages = read.groupBy(*page).agg(F.min(F.struct("landing", "short", "usable")).alias("first")).select(*page, "first.*")

    def listed(dataset: str) -> Column:
        wanted = (F.col("feed") == "star") & (F.col("dataset") == dataset) & (offset >= 0) & (offset % page_size == 0)
        return F.collect_list(F.when(wanted, F.struct("page_offset", "landing", "short"))).alias(dataset)

    polls = pages.groupBy("network", "cycle_ts").agg(
        F.min(F.when(F.col("feed") == "citedia", landing)).alias("parks"),
        listed("realtime"), listed("topology"),
        F.min(F.when(F.col("feed") == "open_meteo", F.struct("landing", "usable"))).alias("primary"),
        F.min(F.when(F.col("feed") == "wttr", landing)).alias("fallback"),
    )

    def completed(dataset: str) -> Column:
        last = F.array_min(F.transform(F.filter(dataset, lambda p: p["short"]), lambda p: p["page_offset"]))
        needed = F.filter(dataset, lambda p: p["page_offset"] <= last)
        return F.when(F.size(needed) == last / page_size + 1, F.array_max(F.transform(needed, lambda p: p["landing"])))

    primary = F.col("primary.landing")
    weather = F.when(F.col("primary.usable"), primary).when(primary.isNotNull() & F.col("fallback").isNotNull(), F.greatest(primary, F.col("fallback")))
    parts = polls.select(
        "network", "cycle_ts", F.col("parks"), completed("realtime").alias("realtime"), completed("topology").alias("topology"), weather.alias("weather")
    )
    names = ["parks", "realtime", "topology", "weather"]
    complete = F.forall(F.array(*names), lambda p: p.isNotNull())
    return parts.select(
        "network", "cycle_ts", *[F.col(n)["response_id"].alias(f"{n}_by") for n in names], complete.alias("complete"),
        F.when(complete, F.greatest(*names)["received_at"]).alias("completed_at"),
    )
