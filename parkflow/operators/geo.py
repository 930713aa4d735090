"""Place lookup, nearest available facility, detours and walking-distance zones.

Nearest-facility search never pairs every request with every facility. Places
are cells of a grid that halves its cell size from level to level. Each request
uses the finest level at which its own cell holds enough facilities for its
filters, and from that the level whose 3 x 3 cells around it are sure to hold the
nearest ones. These cells are then refined, and of the small ones only those are kept
that may hold one of the nearest. Every request is answered exactly in one pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.operators.common import stored, time_bucket
from parkflow.operators.components import connected_components
from parkflow.operators.sequences import runs, stretches, with_running_max
from parkflow.operators.warehouse import daily_facts
from parkflow.functions.geo import EARTH_RADIUS_M, haversine_m

FINEST_CELLS = 2 ** 20  # cells around the equator at level 0 (about 40 m each)
FINEST_DEGREES = 360.0 / FINEST_CELLS
# At this level a cell and its neighbours cover the globe.
COARSEST_LEVEL = 19
# Cells are refined in steps from the coarsest level to this one.
SMALLEST_LEVEL = 1
LEVEL_STEP = 3
ROUNDING = 1e-13  # of a haversine; a few metres at most
ALL_TYPES = "*"


def normalise_text(c: Column) -> Column:
    """Outer white space trimmed and lower-cased; inner spaces and accents kept."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def place_lookup(requests: DataFrame, gazetteer: DataFrame, city: str = "Rennes") -> DataFrame:
    """Resolve request text to a French place: ``<text>, <city>`` first, then the bare text."""
    places = (
        gazetteer.filter(F.lower(F.col("country_code")) == "fr")
        .withColumn("key", normalise_text(F.col("place")))
        .groupBy("key")
        .agg(F.max_by(
            F.struct("place_id", "lat", "lon"),
            F.struct(F.col("importance").isNotNull(), F.coalesce(F.col("importance"), F.lit(0.0)), -F.col("place_id")),
        ).alias("p"))
    )
    q = requests.withColumn("_q", normalise_text(F.col("query"))).filter(F.col("_q").isNotNull() & (F.col("_q") != ""))
    q = q.select(
        "request_id",
        normalise_text(F.concat(F.col("query"), F.lit(f", {city}"))).alias("_k1"),
        F.col("_q").alias("_k2"),
    )
    p1 = places.select(F.col("key").alias("_k1"), F.col("p").alias("_p1"))
    p2 = places.select(F.col("key").alias("_k2"), F.col("p").alias("_p2"))
    j = q.join(p1, "_k1", "left").join(p2, "_k2", "left")
    chosen = F.coalesce(F.col("_p1"), F.col("_p2"))
    return j.filter(chosen.isNotNull()).select(
        "request_id",
        chosen["place_id"].alias("place_id"),
        F.when(F.col("_p1").isNotNull(), "with_city").otherwise("bare").alias("attempt"),
        chosen["lat"].alias("lat"),
        chosen["lon"].alias("lon"),
    )


def _combo_key(types: Column, only_open: Column, hide_full: Column) -> Column:
    return F.to_json(F.struct(F.array_sort(F.array_distinct(types)).alias("t"), only_open.alias("o"), hide_full.alias("h")))


def eligible_classes(points: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per filter combination, the facility classes its pool is drawn from, with their sizes.

    The pool is the open, non-full candidates; only when a combination has
    none anywhere does it fall back to all its candidates. Both inputs here
    are small summaries (distinct filter combinations, distinct classes).
    """
    classes = facilities.groupBy("type", "is_open", "is_full").agg(F.count(F.lit(1)).alias("n"))
    keyed_classes = classes.withColumn("type_key", F.col("type")).unionByName(classes.withColumn("type_key", F.lit(ALL_TYPES)))
    combos = points.select("combo", "types", "only_open", "hide_full").dropDuplicates(["combo"])
    keyed_combos = combos.select(
        "combo", "only_open", "hide_full",
        F.explode(F.when(F.size("types") == 0, F.array(F.lit(ALL_TYPES))).otherwise(F.array_distinct("types"))).alias("type_key"),
    )
    cand = keyed_combos.join(keyed_classes, "type_key").filter(
        (~F.col("only_open") | F.col("is_open")) & (~F.col("hide_full") | ~F.col("is_full"))
    ).select("combo", "type", "is_open", "is_full", "n").dropDuplicates(["combo", "type", "is_open", "is_full"])
    cand = cand.withColumn("pool", F.col("is_open") & ~F.col("is_full"))
    use_pool = cand.groupBy("combo").agg(F.max(F.col("pool").cast("int")).alias("_use_pool"))
    chosen = cand.join(use_pool, "combo").filter((F.col("_use_pool") == 0) | F.col("pool"))
    return chosen.select("combo", class_key().alias("class_key"), "n")


def class_key() -> Column:
    """One join key per facility class; a NULL type is a class of its own."""
    return F.to_json(F.struct(F.col("type").alias("t"), F.col("is_open").alias("o"), F.col("is_full").alias("f")))


def _finest_cell(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Row and column of a point's cell at level 0; shifted right by n bits, they name its cell at level n."""
    cy = F.floor((lat + 90.0) / FINEST_DEGREES).cast("long")
    return cy.alias("cy"), F.pmod(F.floor((lon + 180.0) / FINEST_DEGREES).cast("long"), F.lit(FINEST_CELLS)).alias("cx")


def _cell_reach(lat: Column, level: Column) -> Column:
    """Metres that two points of one cell can be apart at most, one of them at ``lat``."""
    side = F.lit(FINEST_DEGREES) * F.pow(F.lit(2.0), level)
    widest = F.cos(F.radians(F.greatest(F.abs(lat) - side, F.lit(0.0))))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), F.pow(F.sin(F.radians(side / 2)), 2) * (1 + F.cos(F.radians(lat)) * widest))))


def _safe_radius(lat: Column, level: int) -> Column:
    """Metres within which every facility lies in the 3 x 3 cells around a point at ``lat``."""
    if level == COARSEST_LEVEL:
        return F.lit(float("inf"))
    side = FINEST_DEGREES * 2**level
    along_meridian = F.lit(EARTH_RADIUS_M * math.radians(side))
    if FINEST_CELLS >> level <= 3:
        return along_meridian
    phi = F.radians(F.least(F.abs(lat) + 2 * side, F.lit(90.0)))
    return F.least(along_meridian, 2 * EARTH_RADIUS_M * F.asin(F.cos(phi) * math.sin(math.radians(side) / 2)))


def _with_level(points: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Add the level at which the cells around each point hold its ``k`` nearest members.

    Levels are looked up once for each populated cell and filter combination,
    however many requests come from there. Where no cell holds ``k`` members
    there are few, and the coarsest level takes them all.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(COARSEST_LEVEL))).alias("level")
    cell = ["combo", "level", F.expr("shiftright(cy, level)").alias("ly"), F.expr("shiftright(cx, level)").alias("lx")]
    keys = ["combo", "level", "ly", "lx"]
    crowds = members.groupBy("combo", "cy", "cx").agg(F.count(F.lit(1)).alias("n")).select("*", levels).select(*cell, "n")
    full = crowds.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") >= k).select(*keys)
    places = points.select("combo", "cy", "cx").distinct()
    found = places.select("*", levels).select("*", *cell[2:]).join(full, keys, "left_semi").groupBy("combo", "cy", "cx").agg(F.min("level").alias("own"))
    # The k nearest lie no farther than the point's own cell reaches.
    reach = _cell_reach(F.col("lat"), F.col("own"))
    level = F.coalesce(*[F.when(_safe_radius(F.col("lat"), n) >= reach, n) for n in range(COARSEST_LEVEL)], F.lit(COARSEST_LEVEL))
    return points.join(found, ["combo", "cy", "cx"], "left").withColumn("level", level).drop("own")


def _with_bounds(cells: DataFrame) -> DataFrame:
    """Add each cell's edges in degrees and the cosines of its narrowest and widest latitude."""
    side = F.lit(FINEST_DEGREES) * F.pow(F.lit(2.0), F.col("level"))
    cells = cells.withColumn("side", side).withColumns({"south": F.col("ly") * F.col("side") - 90.0, "west": F.col("lx") * F.col("side") - 180.0})
    cells = cells.withColumns({"north": F.col("south") + F.col("side"), "east": F.col("west") + F.col("side")}).drop("side")
    low, high = F.cos(F.radians("south")), F.cos(F.radians("north"))
    return cells.withColumns({
        "narrow": F.greatest(F.least(low, high), F.lit(0.0)), "wide": F.when((F.col("south") < 0) & (F.col("north") > 0), 1.0).otherwise(F.greatest(low, high)),
    })


def _with_reach(found: DataFrame) -> DataFrame:
    """Add ``near`` and ``far``: bounds of the haversine between each row's point and anything in its cell."""
    lat, lon, zero = F.col("lat"), F.col("lon"), F.lit(0.0)
    found = found.withColumns({
        "up": F.greatest(F.col("south") - lat, lat - F.col("north"), zero), "most_up": F.greatest(F.col("north") - lat, lat - F.col("south")),
        "across": F.greatest(F.col("west") - lon, lon - F.col("east"), zero), "most_across": F.greatest(F.col("east") - lon, lon - F.col("west")),
    })
    # The other way round the globe may be shorter.
    across, most_across = F.least("across", F.greatest(360.0 - F.col("most_across"), zero)), F.least("most_across", F.lit(180.0))

    def haversine(dlat: Column, dlon: Column, width: Column) -> Column:
        return F.pow(F.sin(F.radians(dlat / 2)), 2) + F.cos(F.radians(lat)) * width * F.pow(F.sin(F.radians(dlon / 2)), 2)

    return found.withColumns({"near": haversine(F.col("up"), across, F.col("narrow")), "far": haversine(F.col("most_up"), most_across, F.col("wide"))})


def _refined(asked: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Replace the cells around each spot by the small ones that may hold one of its ``k`` nearest members.

    Cells that surely hold ``k`` members within some distance rule out all cells
    beyond it, and only the cells left are divided further. A dense town in a
    wide cell is so met only by the spots that it can serve.
    """
    spot = ["combo", "lat", "lon"]
    levels = F.explode(F.sequence(F.lit(SMALLEST_LEVEL), F.lit(COARSEST_LEVEL), F.lit(LEVEL_STEP))).alias("level")
    cells = members.select("combo", "cy", "cx", levels).groupBy(
        "combo", "level", F.expr("shiftright(cy, level)").alias("ly"), F.expr("shiftright(cx, level)").alias("lx")
    ).agg(F.count(F.lit(1)).alias("n"))
    upper = {"level": F.col("level") + LEVEL_STEP, "ly": F.expr(f"shiftright(ly, {LEVEL_STEP})"), "lx": F.expr(f"shiftright(lx, {LEVEL_STEP})")}
    part = F.struct("level", "ly", "lx", "n", "south", "north", "west", "east", "narrow", "wide").alias("part")
    parts = stored(_with_bounds(cells).select(*[c.alias(name) for name, c in upper.items()], "combo", part), "facility-cells")
    fine = F.col("level") == SMALLEST_LEVEL
    asked = stored(asked, "cells-around")
    done, asked = asked.where(fine), asked.where(~fine)
    while not asked.isEmpty():
        found = _with_reach(asked.join(parts, ["combo", "level", "ly", "lx"]).select(*spot, "part.*")).select(*spot, "level", "ly", "lx", "n", "near", "far")
        found = found.withColumn("held", F.sum("n").over(Window.partitionBy(*spot).orderBy("far")))
        found = found.withColumn("enough", F.min(F.when(F.col("held") >= k, F.col("far"))).over(Window.partitionBy(*spot)))
        left = stored(found.where(F.col("enough").isNull() | (F.col("near") <= F.col("enough") + ROUNDING)).select(*spot, "level", "ly", "lx"), "cells-in-reach")
        done, asked = done.unionByName(left.where(fine)), left.where(~fine)
    return done


def closest(points: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """The exact ``k`` closest members of each point's combination: ``request_id, rank, parking_id, d``.

    ``points``: request_id, lat, lon, combo. ``members``: combo, parking_id, lat,
    lon. ``d`` is in metres; ties go to the smaller id. Requests from one point,
    such as a town's name, are answered together.
    """
    spot = ["combo", "lat", "lon"]
    cell = _finest_cell(F.col("lat"), F.col("lon"))
    members = members.select("combo", "parking_id", F.col("lat").alias("f_lat"), F.col("lon").alias("f_lon"), *cell)
    placed = stored(_with_level(points.select(*spot).distinct().select(*spot, *cell), members, k), "placed-points")
    placed = placed.withColumn("level", F.col("level") + F.pmod(SMALLEST_LEVEL - F.col("level"), F.lit(LEVEL_STEP)))
    around = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)])
    columns = F.expr(f"shiftright({FINEST_CELLS}, level)")
    probes = F.array_distinct(F.transform(around, lambda o: F.struct(
        (F.expr("shiftright(cy, level)") + o["y"]).alias("ly"), F.pmod(F.expr("shiftright(cx, level)") + o["x"], columns).alias("lx")
    )))
    asked = _refined(placed.select(*spot, "level", F.inline(probes)), members, k)
    held = members.withColumns({"ly": F.expr(f"shiftright(cy, {SMALLEST_LEVEL})"), "lx": F.expr(f"shiftright(cx, {SMALLEST_LEVEL})")})
    pairs = asked.join(held, ["combo", "ly", "lx"]).select(
        *spot, "parking_id", haversine_m(F.col("lat"), F.col("lon"), F.col("f_lat"), F.col("f_lon")).alias("d")
    )
    order = Window.partitionBy(*spot).orderBy("d", "parking_id")
    hits = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return points.select("request_id", *spot).join(hits, spot).select("request_id", "rank", "parking_id", "d")


def nearest(points: DataFrame, facilities: DataFrame, k: int = 3) -> DataFrame:
    """Exact k nearest eligible facilities per point.

    ``points``: request_id, lat, lon, types (array), only_open, hide_full.
    ``facilities``: parking_id, lat, lon, type, is_open, is_full (coerced, placed).
    Returns request_id, rank, parking_id, distance_m (truncated metres).
    """
    pts = points.withColumn("combo", _combo_key(F.col("types"), F.col("only_open"), F.col("hide_full")))
    classes = eligible_classes(pts, facilities).select("combo", "class_key")
    members = stored(facilities.withColumn("class_key", class_key()).join(classes, "class_key").select("combo", "parking_id", "lat", "lon"), "eligible-facilities")
    return closest(pts, members, k).select("request_id", F.col("rank").cast("int").alias("rank"), "parking_id", F.floor("d").cast("long").alias("distance_m"))


def availability_changes(facts: DataFrame) -> DataFrame:
    """``parking_id, since, available``: each facility's readings at which its availability changed."""
    available = F.coalesce("is_open", F.lit(False)) & ~F.coalesce("is_full", F.lit(False))
    return runs(stored(stretches(daily_facts(facts), available), "availability-stretches")).select("parking_id", "since", F.col("value").alias("available"))


def available_at(moments: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``available`` as it was at each row's ``at``; NULL before the facility's first reading.

    Moments and changes are read as one sequence per facility and day, in which
    the newest change so far counts, one at the very moment included.
    """
    others = [c for c in moments.columns if c != "parking_id"]
    asked = moments.select("parking_id", F.struct(F.col("at").alias("time"), F.lit(1).alias("asks")).alias("_at"), F.struct(*others).alias("_row"))
    known = changes.select("parking_id", F.struct(F.col("since").alias("time"), F.lit(0).alias("asks")).alias("_at"), F.struct("since", "available").alias("_state"))
    rows = with_running_max(
        asked.unionByName(known, allowMissingColumns=True), "parking_id", "_at", F.col("_state"), time_bucket(F.col("_at.time")), "_newest", inclusive=True
    )
    return rows.where("_at.asks = 1").select("parking_id", "_row.*", F.col("_newest.available").alias("available"))


def detours(points: DataFrame, facilities: DataFrame, changes: DataFrame, first_look: int = 16) -> DataFrame:
    """How much farther than the closest facility the closest available one was at the time of each search.

    ``points``: request_id, lat, lon, types, requested_at. ``facilities``:
    parking_id, lat, lon, type. ``changes`` is of ``availability_changes``. A
    facility counts from its first reading on. Requests meet their closest
    facilities first; only those that find none available look at sixteen times
    as many, until they have seen all that their types admit.
    """
    seen = changes.groupBy("parking_id").agg(F.min("since").alias("first"))
    types = points.select(F.array_sort(F.array_distinct("types")).alias("types")).distinct().withColumn("combo", F.to_json("types"))
    admitted = types.select("combo", F.explode(F.when(F.size("types") == 0, F.array(F.lit(None).cast("string"))).otherwise(F.col("types"))).alias("wanted"), (F.size("types") == 0).alias("any"))
    placed = facilities.where("lat is not null and lon is not null").join(seen, "parking_id")
    keyed = placed.withColumn("wanted", F.col("type")).where("wanted is not null").withColumn("any", F.lit(False)).unionByName(
        placed.withColumns({"wanted": F.lit(None).cast("string"), "any": F.lit(True)})
    )
    same = (keyed["any"] == admitted["any"]) & keyed["wanted"].eqNullSafe(admitted["wanted"])
    members = stored(keyed.join(admitted, same).select("combo", "parking_id", "lat", "lon", "first"), "admitted-facilities")
    opened = members.groupBy("combo").agg(F.min("first").alias("opened"))
    todo = points.withColumn("combo", F.to_json(F.array_sort(F.array_distinct("types")))).join(opened, "combo").where("requested_at >= opened")
    todo, k, found = stored(todo.select("request_id", "lat", "lon", "combo", "requested_at"), "searches"), first_look, None
    while not todo.isEmpty():
        hits = closest(todo, members, k).join(todo.select("request_id", F.col("requested_at").alias("at")), "request_id")
        spot = F.struct("d", "parking_id")
        judged = available_at(hits, changes).groupBy("request_id").agg(
            F.min(F.when(F.col("available").isNotNull(), spot)).alias("nearest"), F.min(F.when(F.col("available"), spot)).alias("free"), F.count(F.lit(1)).alias("seen")
        )
        judged = stored(judged.withColumn("done", F.col("free").isNotNull() | (F.col("seen") < k)), "judged-searches")
        final = judged.where("done and nearest is not null")
        found = final if found is None else found.unionByName(final)
        todo = stored(todo.join(judged.where("not done"), "request_id", "left_semi"), "searches")
        k *= 16
    if found is None:
        return points.sparkSession.createDataFrame([], DETOURS)
    near, free = (F.floor(c).cast("long") for c in ("nearest.d", "free.d"))
    return found.select(
        "request_id", F.col("nearest.parking_id").alias("nearest_id"), near.alias("nearest_m"),
        F.col("free.parking_id").alias("available_id"), free.alias("available_m"), (free - near).alias("detour_m"),
    )


DETOURS = "request_id long, nearest_id string, nearest_m long, available_id string, available_m long, detour_m long"


def nearby_zones(facilities: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Connected groups of facilities linked by distances of at most ``radius_m``.

    Links come from a grid whose cells are at least ``radius_m`` wide, so only
    facilities in neighbouring cells are compared. A zone is a connected
    component of the links, named by its smallest id.
    """
    pts = facilities.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("parking_id", "lat", "lon")
    g_lat = math.degrees(radius_m / EARTH_RADIUS_M)
    top = pts.agg(F.max(F.abs("lat"))).first()[0]
    if top is None:
        return pts.select("parking_id", F.col("parking_id").alias("zone_id"), F.lit(1).cast("long").alias("zone_size"))
    phi = min(90.0, top + g_lat)
    ratio = math.sin(radius_m / EARTH_RADIUS_M / 2) / max(math.cos(math.radians(phi)), 1e-12)
    g_lon = 360.0 if ratio >= 1 else max(math.degrees(2 * math.asin(ratio)), g_lat)
    n_lon = max(1, int(360.0 // g_lon))
    g_lon = 360.0 / n_lon
    cells = pts.select(
        "parking_id", "lat", "lon",
        F.floor((F.col("lat") + 90.0) / g_lat).cast("long").alias("cy"),
        F.pmod(F.floor((F.col("lon") + 180.0) / g_lon).cast("long"), F.lit(n_lon)).alias("cx"),
    )
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    probe = cells.select(
        F.col("parking_id").alias("a"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
        F.col("cy").alias("_cy"), F.col("cx").alias("_cx"), F.explode(offsets).alias("dy"),
    ).select("*", F.explode(offsets).alias("dx")).select(
        "a", "a_lat", "a_lon",
        (F.col("_cy") + F.col("dy")).alias("cy"),
        F.pmod(F.col("_cx") + F.col("dx"), F.lit(n_lon)).alias("cx"),
    ).dropDuplicates(["a", "cy", "cx"])
    pairs = probe.join(cells, ["cy", "cx"]).filter(F.col("a") < F.col("parking_id"))
    links = pairs.filter(haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("lat"), F.col("lon")) <= radius_m).select(
        "a", F.col("parking_id").alias("b")
    ).distinct()
    found = connected_components(links).toDF("parking_id", "zone_id")
    labels = stored(pts.select("parking_id").join(found, "parking_id", "left").withColumn("zone_id", F.coalesce("zone_id", "parking_id")), "zones")
    sizes = labels.groupBy("zone_id").agg(F.count(F.lit(1)).alias("zone_size"))
    return labels.join(sizes, "zone_id").select("parking_id", "zone_id", "zone_size")
