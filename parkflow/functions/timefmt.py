"""Wall-clock conversion, display labels and lake key stamps.

Every function assumes the session time zone is UTC (see ``session.prepare_session``);
grouping is always done on UTC instants and converted afterwards, because two
instants share one local time when the clocks go back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Paris"
STAMP_FORMAT = "yyyyMMdd_HHmmss"


def to_local(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """A UTC instant as the zone's wall-clock time (``timestamp_ntz``)."""
    return F.from_utc_timestamp(ts, zone).cast("timestamp_ntz")


def long_label(local: Column) -> Column:
    return F.date_format(local, "dd/MM/yyyy à HH:mm")


def short_label(local: Column) -> Column:
    return F.date_format(local, "dd/MM à HH:mm")


def time_label(local: Column) -> Column:
    return F.date_format(local, "HH:mm")


def key_time(key: Column) -> Column:
    """First ``YYYYMMDD_HHMMSS`` stamp of a lake key as a UTC instant; NULL if absent or impossible."""
    stamp = F.regexp_extract(key, r"(\d{8}_\d{6})", 1)
    return F.when(stamp != "", F.try_to_timestamp(stamp, F.lit(STAMP_FORMAT)))


def stamp(ts: Column) -> Column:
    """A UTC instant written as a lake key stamp."""
    return F.date_format(ts, STAMP_FORMAT)
