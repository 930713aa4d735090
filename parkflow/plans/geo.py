"""Map search jobs: distances, place lookup, nearest available facility, zones and search demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions.geo import haversine_m
from parkflow.operators import geo as G
from parkflow.operators import warehouse as W
from parkflow.operators.common import stored
from parkflow.session import ensure_checkpoint_dir, prepare_session
from parkflow.sources.tables import Tables


def _tables(spark: SparkSession, table_dir: str) -> Tables:
    prepare_session(spark)
    ensure_checkpoint_dir(spark)
    return Tables(spark, table_dir)


def haversine_distance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distance between each centre facility's stored position and its fixed lookup position."""
    t = _tables(spark, table_dir)
    p = t.parkings.select("parking_id", "lat", "lon")
    c = t.centre_coordinates.select("parking_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    j = p.join(c, "parking_id").filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("c_lat").isNotNull() & F.col("c_lon").isNotNull()
    )
    return j.select("parking_id", haversine_m(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon")).alias("distance_m"))


def placed_facilities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coerced current state of facilities with a position, written once for the search rounds."""
    t = _tables(spark, table_dir)
    rows = W.coerce_defaults(W.current_state(t.parkings, t.availability_snapshots)).filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).select("parking_id", "lat", "lon", "type", "is_open", "is_full")
    return stored(rows, "placed-facilities")


def nearest_available(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """The k nearest open, non-full facilities (under each request's filters) per positioned request."""
    t = _tables(spark, table_dir)
    points = t.search_requests.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "request_id", "lat", "lon", "types", "only_open", "hide_full"
    )
    return G.nearest(points, placed_facilities(spark, table_dir), k)


def place_lookup(spark: SparkSession, table_dir: str, city: str = "Rennes") -> DataFrame:
    t = _tables(spark, table_dir)
    return G.place_lookup(t.search_requests, t.gazetteer, city)


def search_points(t: Tables, city: str = "Rennes") -> DataFrame:
    """Where each request searches: its own position, else its resolved place (``point_source``)."""
    req = t.search_requests
    places = G.place_lookup(req, t.gazetteer, city).select(
        "request_id", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")
    )
    own = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return req.join(places, "request_id", "left").select(
        "request_id", "requested_at", "types", "only_open", "hide_full",
        F.when(own, "position").when(F.col("p_lat").isNotNull(), "place").alias("point_source"),
        F.when(own, F.col("lat")).otherwise(F.col("p_lat")).alias("lat"),
        F.when(own, F.col("lon")).otherwise(F.col("p_lon")).alias("lon"),
    ).filter(F.col("point_source").isNotNull())


def place_to_nearest(spark: SparkSession, table_dir: str, k: int = 3, city: str = "Rennes") -> DataFrame:
    """Every request answered: its own position, else its resolved place, then the nearest facilities."""
    points = stored(search_points(_tables(spark, table_dir), city), "search-points")
    hits = G.nearest(points, placed_facilities(spark, table_dir), k)
    return hits.join(points.select("request_id", "point_source"), "request_id").select(
        "request_id", "point_source", "rank", "parking_id", "distance_m"
    )


def search_detours(spark: SparkSession, table_dir: str, city: str = "Rennes") -> DataFrame:
    """How much farther each past search had to go because nearer facilities were closed or full at that moment."""
    t = _tables(spark, table_dir)
    changes = stored(G.availability_changes(t.availability_snapshots), "availability-changes")
    return G.detours(stored(search_points(t, city), "search-points"), t.parkings, changes)


def nearby_zones(spark: SparkSession, table_dir: str, radius_m: float = 500.0) -> DataFrame:
    return G.nearby_zones(_tables(spark, table_dir).parkings, radius_m)


def search_demand(spark: SparkSession, table_dir: str, city: str = "Rennes") -> DataFrame:
    """Searches per network and normalised text, and whether the gazetteer resolves the text."""
    t = _tables(spark, table_dir)
    req = t.search_requests.withColumn("query_norm", G.normalise_text(F.col("query"))).filter(
        F.col("query_norm").isNotNull() & (F.col("query_norm") != "")
    )
    demand = req.groupBy("network", "query_norm").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )
    texts = demand.select(F.col("query_norm").alias("request_id"), F.col("query_norm").alias("query")).distinct()
    found = G.place_lookup(texts, t.gazetteer, city).select(F.col("request_id").alias("query_norm"), F.lit(True).alias("resolved"))
    return demand.join(found, "query_norm", "left").select(
        "network", "query_norm", "requests", "first_at", "last_at", F.coalesce("resolved", F.lit(False)).alias("resolved")
    )


HAVERSINE_DISTANCE_SQL = """
SELECT p.parking_id,
       6371000.0 * 2 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) AS distance_m
FROM (SELECT p.parking_id,
             pow(sin(radians(c.lat - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - p.lon) / 2), 2) AS a
      FROM parkings p JOIN centre_coordinates c USING (parking_id)
      WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL AND c.lat IS NOT NULL AND c.lon IS NOT NULL) p
"""

PLACE_LOOKUP_SQL = """
WITH places AS (
  SELECT key, arg_max(struct_pack(place_id := place_id, lat := lat, lon := lon),
                      struct_pack(has := importance IS NOT NULL, imp := coalesce(importance, 0.0), neg := -place_id)) AS p
  FROM (SELECT *, lower(regexp_replace(place, '^\\s+|\\s+$', '', 'g')) AS key FROM gazetteer WHERE lower(country_code) = 'fr')
  GROUP BY key),
q AS (
  SELECT request_id, lower(regexp_replace(query || ', Rennes', '^\\s+|\\s+$', '', 'g')) AS k1,
         lower(regexp_replace(query, '^\\s+|\\s+$', '', 'g')) AS k2
  FROM search_requests)
SELECT request_id, coalesce(p1.p, p2.p).place_id AS place_id,
       CASE WHEN p1.p IS NOT NULL THEN 'with_city' ELSE 'bare' END AS attempt,
       coalesce(p1.p, p2.p).lat AS lat, coalesce(p1.p, p2.p).lon AS lon
FROM q LEFT JOIN places p1 ON p1.key = q.k1 LEFT JOIN places p2 ON p2.key = q.k2
WHERE q.k2 IS NOT NULL AND q.k2 <> '' AND coalesce(p1.p, p2.p) IS NOT NULL
"""

NEAREST_AVAILABLE_SQL = """
WITH cs AS (
  SELECT p.parking_id, p.type, p.lat, p.lon, coalesce(n.is_open, false) AS is_open, coalesce(n.is_full, false) AS is_full
  FROM parkings p LEFT JOIN (
    SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY parking_id ORDER BY snapshot_time DESC, id) AS rn
                   FROM availability_snapshots f) WHERE rn = 1) n USING (parking_id)
  WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL),
req AS (SELECT * FROM search_requests WHERE lat IS NOT NULL AND lon IS NOT NULL),
cand AS (
  SELECT r.request_id, r.lat AS rlat, r.lon AS rlon, f.parking_id, f.lat, f.lon, f.is_open, f.is_full
  FROM req r JOIN cs f ON (len(r.types) = 0 OR coalesce(list_contains(r.types, f.type), false))
   AND (NOT r.only_open OR f.is_open) AND (NOT r.hide_full OR NOT f.is_full)),
flag AS (SELECT request_id, bool_or(is_open AND NOT is_full) AS has_pool FROM cand GROUP BY request_id),
pool AS (SELECT c.* FROM cand c JOIN flag USING (request_id) WHERE NOT has_pool OR (is_open AND NOT is_full)),
d AS (
  SELECT request_id, parking_id,
         6371000.0 * 2 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) AS dist
  FROM (SELECT request_id, parking_id,
               pow(sin(radians(lat - rlat) / 2), 2) + cos(radians(rlat)) * cos(radians(lat)) * pow(sin(radians(lon - rlon) / 2), 2) AS a
        FROM pool)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY dist, parking_id) AS rank FROM d)
SELECT request_id, rank::INTEGER AS rank, parking_id, floor(dist)::BIGINT AS distance_m FROM r WHERE rank <= 3
"""

SEARCH_DETOURS_SQL = """
WITH points AS (
  SELECT r.request_id, r.requested_at, r.types, CASE WHEN r.lat IS NOT NULL AND r.lon IS NOT NULL THEN r.lat ELSE p.lat END AS plat,
         CASE WHEN r.lat IS NOT NULL AND r.lon IS NOT NULL THEN r.lon ELSE p.lon END AS plon
  FROM search_requests r LEFT JOIN (""" + PLACE_LOOKUP_SQL + """) p USING (request_id)),
cand AS (
  SELECT request_id, requested_at, parking_id,
         pow(sin(radians(f.lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - plon) / 2), 2) AS a
  FROM points JOIN parkings f ON len(types) = 0 OR coalesce(list_contains(types, f.type), false)
  WHERE plat IS NOT NULL AND f.lat IS NOT NULL AND f.lon IS NOT NULL),
state AS (
  SELECT request_id, parking_id, any_value(a) AS a,
         arg_max(coalesce(is_open, false) AND NOT coalesce(is_full, false), struct_pack(t := snapshot_time, i := -id)) AS free
  FROM cand JOIN availability_snapshots USING (parking_id) WHERE snapshot_time <= requested_at GROUP BY request_id, parking_id),
d AS (SELECT request_id, parking_id, free, 6371000.0 * 2 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0))) AS d FROM state),
best AS (
  SELECT request_id, min(struct_pack(d := d, p := parking_id)) AS n, min(struct_pack(d := d, p := parking_id)) FILTER (free) AS f FROM d GROUP BY request_id)
SELECT request_id, n.p AS nearest_id, floor(n.d)::BIGINT AS nearest_m, f.p AS available_id, floor(f.d)::BIGINT AS available_m,
       floor(f.d)::BIGINT - floor(n.d)::BIGINT AS detour_m
FROM best
"""

ORACLES = {
    "search_detours": SEARCH_DETOURS_SQL,
    "nearest_available": NEAREST_AVAILABLE_SQL,
    "haversine_distance": HAVERSINE_DISTANCE_SQL,
    "place_lookup": PLACE_LOOKUP_SQL,
}
