"""Forecasts, month-by-month tests and baskets against direct computations."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from tests.rows import raw_df, raw_line
from tillroll.operators.baskets import invoice_products, invoices_per_product, products_bought_together, returns_by_original_sale
from tillroll.operators.marts import daily_fact
from tillroll.operators.planning import forecast_next_week
from tillroll.operators.prior_features import PREDICTORS, backtest_by_month, point_in_time_features
from tillroll.operators.quality import ContractFailure
from tillroll.operators.staging import stage_lines
from tillroll.plans import entrypoints as ep

NOON = dt.datetime(2025, 1, 1, 12, 0)


def plain_forecast(fact):
    """The forecast with one cell for every series and day."""
    first, last = fact["sale_date"].min(), fact["sale_date"].max()
    n_days = (last - first).days + 1
    series = {key: i for i, key in enumerate(sorted(set(zip(fact["stock_code"], fact["country"]))))}
    units, starts = np.zeros((len(series), n_days)), np.full(len(series), n_days)
    for code, country, day, quantity in zip(fact["stock_code"], fact["country"], fact["sale_date"], fact["total_quantity"]):
        row, at = series[code, country], (day - first).days
        units[row, at] += quantity
        starts[row] = min(starts[row], at)

    def known(day):
        week, month, year = ((day - 6, day), (day - 27, day), (day - 363, day - 357))
        return np.stack([units[:, max(0, a) : max(0, b + 1)].sum(axis=1) for a, b in (week, month, year)], axis=1)

    x, y = [], []
    day = n_days - 8
    while day - 363 >= 0:
        rows = starts <= day
        x.append(known(day)[rows])
        y.append(units[rows, day + 1 : day + 8].sum(axis=1))
        day -= 7
    x = np.concatenate(x)
    weights = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), np.concatenate(y), rcond=None)[0]
    now = known(n_days - 1)
    fitted = weights[0] + now @ weights[1:]
    return {key: (*now[i], fitted[i]) for key, i in series.items()}, last


def test_forecast_equals_a_fit_over_all_days(spark, sf_mid):
    fact = ep.Layers(spark, sf_mid).fact.toPandas()
    expected, last = plain_forecast(fact)
    rows = ep.forecast_next_week(spark, sf_mid).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert r["forecast_start"] == last + dt.timedelta(days=1)
        got = (r["units_7d"], r["units_28d"], r["units_last_year"], r["forecast_units"])
        assert got == pytest.approx(expected[r["stock_code"], r["country"]], rel=1e-7, abs=1e-7)


def test_forecast_needs_a_year_of_history(spark):
    fact = daily_fact(stage_lines(raw_df(spark, [raw_line()])))
    with pytest.raises(ContractFailure, match="year of history"):
        forecast_next_week(fact)
    with pytest.raises(ContractFailure, match="empty"):
        forecast_next_week(fact.where("false"))


def test_backtest_equals_separate_fits(spark, sf_mid):
    rows = ep.build_point_in_time_features(spark, sf_mid).toPandas().fillna({"last_unit_price": 0})
    x = np.column_stack([np.ones(len(rows)), rows[PREDICTORS].astype(float)])
    y = rows["total_quantity"].to_numpy(float)
    days = rows["sale_date"].to_numpy("datetime64[D]")
    months = days.astype("datetime64[M]")
    found = {r["month_start"]: r for r in ep.backtest_by_month(spark, sf_mid).collect()}
    expected = [m for m in np.unique(months) if (m.astype("datetime64[D]") - days.min()).astype(int) >= 365]
    assert sorted(found) == [m.astype("datetime64[D]").item() for m in expected]
    for month in expected:
        train, test = months < month, months == month
        weights = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        error = y[test] - x[test] @ weights
        naive = np.abs(y[test] - rows["rolling_7d_quantity"].to_numpy(float)[test]).mean()
        r2 = 1 - (error**2).sum() / ((y[test] - y[test].mean()) ** 2).sum()
        r = found[month.astype("datetime64[D]").item()]
        assert (r["n_train"], r["n_test"]) == (train.sum(), test.sum())
        got = (r["mae"], r["rmse"], r["r2"], r["naive_mae"])
        assert got == pytest.approx((np.abs(error).mean(), np.sqrt((error**2).mean()), r2, naive), rel=1e-7)


def test_backtest_of_short_or_empty_histories(spark):
    features = point_in_time_features(daily_fact(stage_lines(raw_df(spark, [raw_line()]))))
    assert backtest_by_month(features).count() == 0
    with pytest.raises(ContractFailure):
        backtest_by_month(features.where("false"))


def test_later_lines_never_change_a_feature_row(spark, sf_small):
    fact = ep.Layers(spark, sf_small).fact
    cut = dt.date(2025, 3, 1)
    early = point_in_time_features(fact.where(f"sale_date < '{cut}'"))
    all_days = point_in_time_features(fact).where(f"sale_date < '{cut}'")
    assert early.count() == all_days.count() > 0
    assert early.exceptAll(all_days).isEmpty()


def test_pairs_with_a_long_invoice_and_a_common_product(spark):
    """Invoice L holds 300 products, and product P000 is on every invoice."""
    codes = [f"P{i:03}" for i in range(300)]
    invoices = {"L": codes, **{f"I{i}": ["P000", codes[1 + i % 7], codes[290 - i % 3]] for i in range(60)}, "S": ["X"]}
    lines = [raw_line(invoice=i, stock_code=c, quantity=q) for i, held in invoices.items() for c in held for q in (1, 2)]
    lines += [raw_line(invoice="C1", stock_code=c) for c in codes[:20]]
    held = invoice_products(stage_lines(raw_df(spark, lines)))
    for least in (1, 5):
        expected = {}
        for products in invoices.values():
            for pair in combinations(sorted(products), 2):
                expected[pair] = expected.get(pair, 0) + 1
        expected = {pair: n for pair, n in expected.items() if n >= least}
        rows = products_bought_together(held, invoices_per_product(held), least).collect()
        assert {(r["product_a"], r["product_b"]): r["invoices_both"] for r in rows} == expected
        assert len(rows) == len(expected)
    common = next(r for r in rows if r["product_a"] == "P000")
    assert common["invoices_a"] == 61 and common["lift"] == pytest.approx(62 / 61)


def test_returns_go_to_the_latest_sale_of_the_same_customer(spark):
    def line(invoice, day, quantity, customer="1", code="A"):
        when = NOON + dt.timedelta(days=day)
        return raw_line(invoice=invoice, invoice_date=when, quantity=quantity, customer_id=customer, stock_code=code)

    lines = [
        line("1", 0, 5), line("2", 3, 5), line("3", 9, 5), line("4", 4, -2), line("5", 3, 9, "2"),
        line("C1", 3, -1), line("C2", 5, -2), line("C3", 5, -4, "3"), line("C4", 5, -8, None), line("C5", 5, 3, "1", "Z"),
    ]
    rows = returns_by_original_sale(stage_lines(raw_df(spark, lines))).collect()
    day = (NOON + dt.timedelta(days=3)).date()
    assert {tuple(r) for r in rows} == {("A", day, 2, 3, 1.0), ("A", None, 2, 12, None), ("Z", None, 1, 3, None)}
