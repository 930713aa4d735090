"""Temperature against occupancy on made-up readings."""

from __future__ import annotations

import pytest

from parkflow.operators import analytics as A


def test_values_that_never_change_have_no_correlation(spark):
    pairs = {
        "steady weather": [(9.1, 10.0), (9.1, 20.0), (9.1, 60.0)], "steady site": [(1.0, 50.0), (2.0, 50.0)], "single": [(1.0, 2.0)],
        "rising": [(1.0, 10.0), (2.0, 20.0), (3.0, 30.0), (None, 5.0)], "mixed": [(1.0, 2.0), (2.0, 1.0), (3.0, 3.0)],
    }
    rows = [(name, *pair) for name, found in pairs.items() for pair in found]
    facts = spark.createDataFrame(rows, "parking_id string, temperature_c double, occupancy_rate double")
    facts = facts.selectExpr("parking_id", "cast(temperature_c as decimal(4,1)) temperature_c", "cast(occupancy_rate as decimal(5,1)) occupancy_rate")
    got = {r[0]: (r[1], r[2]) for r in A.temperature_occupancy_correlation(facts).collect()}
    assert got == {
        "steady weather": (3, None), "steady site": (2, None), "single": (1, None),
        "rising": (3, pytest.approx(1.0)), "mixed": (3, pytest.approx(0.5)),
    }
