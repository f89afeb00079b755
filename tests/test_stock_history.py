"""Replayed reorder points against a day-by-day simulation of each product."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests.rows import raw_df, raw_line
from tillroll.operators.marts import daily_fact
from tillroll.operators.staging import stage_lines
from tillroll.operators.stock_history import replay_reorder_points, suspected_stockouts
from tillroll.plans import entrypoints as ep


def simulate(demand: list[int], reorder_point: int, quantity: int) -> tuple:
    stock, arrivals = reorder_point + quantity, Counter()
    lost, short, orders, stocks = 0, 0, 0, 0
    for day, wanted in enumerate(demand):
        stock += arrivals.pop(day, 0)
        missing = max(0, wanted - stock)
        stock -= wanted - missing
        lost, short = lost + missing, short + (missing > 0)
        if stock + sum(arrivals.values()) <= reorder_point:
            arrivals[day + 7] = quantity
            orders += 1
        stocks += stock
    return reorder_point, quantity, sum(demand), lost, short, orders, stocks / len(demand)


@pytest.mark.parametrize("data", ["sf_mid", "odd_dir"])
def test_replay_equals_a_simulation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fact = ep.Layers(spark, data_dir).fact.toPandas()
    days = sorted(set(fact["sale_date"]))
    cutoff, last = days[max(1, int(0.8 * len(days)))], days[-1]
    known_until = max(d for d in days if d < cutoff)
    units = defaultdict(Counter)
    for code, day, quantity in zip(fact["stock_code"], fact["sale_date"], fact["total_quantity"]):
        units[code][day] += quantity
    expected = {}
    for code, by_day in units.items():
        early = {d: u for d, u in by_day.items() if d < cutoff}
        if not early:
            continue
        n = (known_until - min(early)).days + 1
        total, squares = sum(early.values()), sum(u * u for u in early.values())
        spread = math.sqrt((n * squares - total**2) / (n * (n - 1))) if n > 1 else 0
        point = math.ceil(max(0, total / n * 7 + 1.65 * spread * math.sqrt(7)))
        demand = [max(0, by_day[cutoff + dt.timedelta(days=i)]) for i in range((last - cutoff).days + 1)]
        expected[code] = simulate(demand, point, max(1, -(-28 * total // n)))
    rows = {r["stock_code"]: tuple(r)[1:] for r in ep.replay_reorder_points(spark, data_dir).collect()}
    assert rows.keys() == expected.keys() and rows
    for code, found in rows.items():
        assert found == pytest.approx(expected[code], rel=1e-12)


def test_short_histories_have_nothing_to_replay_or_suspect(spark):
    fact = daily_fact(stage_lines(raw_df(spark, [raw_line()])))
    for rows in (fact, fact.where("false")):
        assert replay_reorder_points(rows).count() == 0
        assert suspected_stockouts(rows).count() == 0
