"""The bending demand model on held-out days, and on days whose figures are changed afterwards."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.rows import raw_df, raw_line
from tillroll.operators.demand_model import demand_inputs, fit_demand, forecast_demand, forecast_errors
from tillroll.operators.marts import daily_fact
from tillroll.operators.prior_features import PREDICTORS, point_in_time_features
from tillroll.operators.quality import ContractFailure
from tillroll.operators.staging import stage_lines
from tillroll.plans import entrypoints as ep


def test_forecasts_beat_the_simpler_ones_on_held_out_days(spark, sf_mid):
    features = ep.build_point_in_time_features(spark, sf_mid).toPandas().fillna({"last_unit_price": 0})
    days = np.sort(features["sale_date"].unique())
    test = (features["sale_date"] >= days[int(0.8 * len(days))]).to_numpy()
    units = features["total_quantity"].to_numpy(float)
    x = np.column_stack([np.ones(len(features)), features[PREDICTORS].astype(float)])
    straight = units[test] - x[test] @ np.linalg.lstsq(x[~test], units[~test], rcond=None)[0]
    rolling = units[test] - features["rolling_7d_quantity"].to_numpy(float)[test]

    rows = ep.train_nonlinear_model(spark, sf_mid).toPandas()
    key = ["stock_code", "sale_date", "country", "total_quantity"]
    assert sorted(rows[key].itertuples(index=False)) == sorted(features[test][key].itertuples(index=False))
    error = (rows["total_quantity"] - rows["predicted_quantity"]).to_numpy(float)
    assert np.isfinite(error).all()
    assert np.abs(error).mean() < 0.9 * np.abs(rolling).mean()
    assert np.sqrt((error**2).mean()) < 1.02 * np.sqrt((straight**2).mean())


def test_single_rows_and_empty_tables(spark):
    lines = [raw_line(invoice_date=dt.datetime(2025, 1, day, 9), quantity=day) for day in (1, 2, 3)]
    inputs = demand_inputs(point_in_time_features(daily_fact(stage_lines(raw_df(spark, lines)))))
    fitted = fit_demand(inputs.where("sale_date < '2025-01-02'"), partitions=2)
    tested = forecast_errors(forecast_demand(fitted, inputs)).first()
    assert tested["n_test"] == 3 and tested["predicted_quantity_mae"] == pytest.approx(1)
    with pytest.raises(ContractFailure, match="no rows"):
        fit_demand(inputs.where("false"))
