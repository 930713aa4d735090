"""Dashboard and map views over the current state: filters, statuses, cards, rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.functions import status as S
from parkflow.operators.common import with_position


def type_filter(type_col: Column, types: Sequence[str] | Column) -> Column:
    """True when no type is chosen or the type is among the chosen ones (NULL type matches no list)."""
    if isinstance(types, Column):
        return (F.size(types) == 0) | F.coalesce(F.array_contains(types, type_col), F.lit(False))
    if not types:
        return F.lit(True)
    return F.coalesce(type_col.isin(list(types)), F.lit(False))


def facility_filter(types: Sequence[str] | Column = (), only_open: bool | Column = True, hide_full: bool | Column = False) -> Column:
    """The user's facility filter as one predicate over coerced rows."""
    only_open_c = only_open if isinstance(only_open, Column) else F.lit(bool(only_open))
    hide_full_c = hide_full if isinstance(hide_full, Column) else F.lit(bool(hide_full))
    return (
        type_filter(F.col("type"), types)
        & (~only_open_c | F.col("is_open"))
        & (~hide_full_c | ~F.col("is_full"))
    )


def filter_facilities(coerced: DataFrame, types: Sequence[str] = (), only_open: bool = True, hide_full: bool = False) -> DataFrame:
    return coerced.filter(facility_filter(types, only_open, hide_full)).select(
        "parking_id", "name", "type", "is_open", "is_full", "free_spaces", "occupancy_rate"
    )


def search_by_name(coerced: DataFrame, pattern: str = "gare|h.tel") -> DataFrame:
    """Names containing a match of a case-insensitive (Unicode) regular expression."""
    rows = coerced if pattern == "" else coerced.filter(F.col("name").rlike("(?iu)" + pattern))
    return rows.select("parking_id", "name")


def filter_geolocated(coerced: DataFrame) -> DataFrame:
    return coerced.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def with_band(coerced: DataFrame) -> DataFrame:
    return coerced.withColumn("band", S.occupancy_band(F.col("occupancy_rate")))


def with_label(coerced: DataFrame) -> DataFrame:
    return coerced.withColumn("label", S.availability_label(F.col("is_full"), F.col("is_critical")))


def with_status(coerced: DataFrame) -> DataFrame:
    st = S.facility_status(F.col("occupancy_rate"), F.col("is_full"), F.col("is_open"))
    return coerced.withColumn("_st", st).withColumns({
        "hex_color": F.col("_st.hex_color"),
        "label_statut": F.col("_st.label_statut"),
        "css_class": F.col("_st.css_class"),
    }).drop("_st")


def with_marker_weights(coerced: DataFrame) -> DataFrame:
    """Marker sizes: free spaces floored at 10; capacity scaled into [28, 56]."""
    cap = F.least(F.col("total_spaces"), F.lit(1200)).cast("double") / 26.0 + 18.0
    return coerced.withColumns({
        "free_weight": F.greatest(F.col("free_spaces"), F.lit(10)).cast("int"),
        "capacity_weight": F.greatest(F.lit(28.0), F.least(F.lit(56.0), cap)),
    })


def with_card(coerced: DataFrame) -> DataFrame:
    """Plain-text facts of the hover card."""
    r = F.col("occupancy_rate")
    filled = F.bround(r / 10, 0).cast("int")
    return coerced.withColumns({
        "progress": F.least(r.cast("double") / 100.0, F.lit(1.0)),
        "percent": F.least(r.cast("int"), F.lit(100)),
        "badge": F.when(F.col("type") == "Centre-ville", "CV").otherwise("P+R"),
        "rate_text": F.concat(F.bround(r, 0).cast("int").cast("string"), F.lit(" %")),
        "gauge": F.concat(F.repeat(F.lit("█"), filled), F.repeat(F.lit("░"), 10 - filled)),
        "free_text": F.concat_ws(" / ", F.col("free_spaces").cast("string"), F.col("total_spaces").cast("string")),
    })


def map_serving_table(coerced: DataFrame) -> DataFrame:
    """One row per placeable facility with everything the map draws."""
    rows = with_card(with_marker_weights(with_status(filter_geolocated(coerced))))
    return rows.select(
        "parking_id", "name", "lat", "lon", "free_spaces", "total_spaces", "occupancy_rate",
        "hex_color", "label_statut", "css_class", "free_weight", "capacity_weight",
        "badge", "gauge", "rate_text", "free_text",
    )


def rank_by_occupancy(current: DataFrame, observed_only: bool = False) -> DataFrame:
    """Most occupied first, NULL rates last, ties by ``parking_id``."""
    rows = current.filter(F.col("snapshot_time").isNotNull()) if observed_only else current
    order = [F.col("occupancy_rate").desc_nulls_last(), F.col("parking_id").asc()]
    return with_position(rows, order).select(
        "position", "parking_id", "name", "occupancy_rate", "free_spaces", "total_spaces", "status"
    )


def rank_by_free_spaces(current: DataFrame) -> DataFrame:
    """Within each type, fewest free spaces first (NULL last), ties by ``parking_id``."""
    order = [F.col("free_spaces").asc_nulls_last(), F.col("parking_id").asc()]
    return with_position(current, order, group_cols=("type",)).select(
        "type", "position", "parking_id", "name", "free_spaces", "total_spaces"
    )
