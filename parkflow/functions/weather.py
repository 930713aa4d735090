"""Weather code labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# WMO weather interpretation codes and the French labels the dashboards show.
WMO_LABELS = {
    0: "Ciel dégagé",
    1: "Principalement dégagé",
    2: "Partiellement nuageux",
    3: "Nuageux",
    45: "Brouillard",
    48: "Brouillard givrant",
    51: "Bruine légère",
    53: "Bruine",
    55: "Bruine dense",
    61: "Pluie légère",
    63: "Pluie",
    65: "Pluie forte",
    71: "Neige légère",
    73: "Neige",
    75: "Neige forte",
    80: "Averses légères",
    81: "Averses",
    82: "Averses violentes",
    95: "Orage",
    96: "Orage avec grêle",
    99: "Orage violent",
}


def weather_code_label(code: Column) -> Column:
    """French label of a WMO code; unknown codes read ``Code <n>``."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in WMO_LABELS.items()))
    return F.coalesce(F.try_element_at(mapping, code.cast("int")), F.concat(F.lit("Code "), code.cast("int").cast("string")))
