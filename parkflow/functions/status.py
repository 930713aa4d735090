"""Occupancy KPIs and the three display status rules.

The dashboards use three rules that disagree on purpose (rate band, flag
label and map status); each is kept as its own expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parkflow.functions.rounding import round_binary_half_even

CRITICAL_FREE = 20
NEARLY_FULL_RATE = 70.0
FULL_RATE = 90.0


def occupancy_rate(occupied: Column, total: Column) -> Column:
    """``occupied / total * 100`` to one decimal (binary half-even); 0.0 without capacity."""
    raw = occupied.cast("double") / total.cast("double") * 100.0
    return F.when(total > 0, round_binary_half_even(raw, 1)).otherwise(F.lit(0.0))


def is_critical(free: Column, is_open: Column, threshold: int = CRITICAL_FREE) -> Column:
    return (free <= threshold) & is_open


def is_full(free: Column, is_open: Column) -> Column:
    return (free == 0) & is_open


def occupancy_band(rate: Column, red: float = FULL_RATE, yellow: float = NEARLY_FULL_RATE) -> Column:
    """Colour by rate alone."""
    return F.when(rate >= red, "red").when(rate >= yellow, "yellow").otherwise("green")


def availability_label(full: Column, critical: Column) -> Column:
    return F.when(full, "Complet").when(critical, "Critique").otherwise("Disponible")


def facility_status(rate: Column, full: Column, is_open: Column, red: float = FULL_RATE, yellow: float = NEARLY_FULL_RATE) -> Column:
    """Map status as ``struct(hex_color, label_statut, css_class)``; the first matching rule wins."""

    def s(color: str, label: str, css: str) -> Column:
        return F.struct(F.lit(color).alias("hex_color"), F.lit(label).alias("label_statut"), F.lit(css).alias("css_class"))

    return (
        F.when(~is_open, s("#95a5a6", "Fermé", "gray"))
        .when(full | (rate >= red), s("#e74c3c", "Complet", "red"))
        .when(rate >= yellow, s("#f39c12", "Quasi-plein", "yellow"))
        .otherwise(s("#2ecc71", "Disponible", "green"))
    )
