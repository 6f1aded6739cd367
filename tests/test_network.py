"""Airport importance against the exact solution of its equations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from punctuality import jobs


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_importance_solves_the_travellers_equations(spark, request, data):
    folder = request.getfixturevalue(data)
    flights = pd.read_parquet(f"{folder}/flight_records.parquet", columns=["origin", "dest", "cancelled"])
    flights = flights[flights.cancelled != 1]
    names = sorted({*flights.origin, *flights.dest})
    at = {name: k for k, name in enumerate(names)}
    moves = np.zeros((len(names), len(names)))
    np.add.at(moves, (flights.origin.map(at), flights.dest.map(at)), 1)
    departures, arrivals = moves.sum(axis=1), moves.sum(axis=0)
    odds = np.full_like(moves, 1 / len(names))
    leaves = departures > 0
    odds[leaves] = 0.85 * moves[leaves] / departures[leaves, None] + 0.15 / len(names)
    equations = np.vstack([odds.T - np.eye(len(names)), np.ones(len(names))])
    want = np.linalg.lstsq(equations, np.append(np.zeros(len(names)), 1.0), rcond=None)[0]
    got = {r["airport"]: r for r in jobs.airport_network_importance(spark, folder).collect()}
    assert sorted(got) == names
    for name, k in at.items():
        assert (got[name]["departures"], got[name]["arrivals"]) == (departures[k], arrivals[k])
        assert got[name]["importance"] == pytest.approx(want[k], rel=1e-6)
