"""Reports shuffle the lines once where one shuffle can serve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators.quality import raw_duplicate_report
from tillroll.operators.reports import invoice_totals
from tillroll.operators.staging import LINES_PER_TASK, deal_out, stage_lines
from tillroll.plans.entrypoints import run_contracts, suspected_stockouts
from tillroll.plans.merge_state import description_state
from tests.rows import LOADED, raw_df, raw_line


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_invoice_totals_take_one_shuffle(spark):
    raw = raw_df(spark, [raw_line(), raw_line(), raw_line(stock_code="22720", customer_id=None), raw_line("2")])
    totals = invoice_totals(stage_lines(raw))
    assert exchanges(totals) == 1
    rows = {r["invoice"]: (r["lines"], r["products"], r["customers"], r["countries"]) for r in totals.collect()}
    assert rows == {"100": (2, 2, 1, 1), "2": (1, 1, 1, 1)}


def test_raw_duplicates_shuffle_lines_once(spark):
    raw = raw_df(spark, [raw_line(), raw_line(loaded_at=LOADED + dt.timedelta(days=1))])
    report = raw_duplicate_report(raw)
    assert exchanges(report) == 2  # the lines, then one row per file
    assert [tuple(r) for r in report.collect()] == [("f.csv", 2, 1)]


def test_tasks_grow_with_the_number_of_lines(spark):
    raw = raw_df(spark, [raw_line(), raw_line("2")])
    assert deal_out(raw, 30 * LINES_PER_TASK, "invoice").rdd.getNumPartitions() == 30
    assert deal_out(raw, 30 * LINES_PER_TASK + 1, "invoice").rdd.getNumPartitions() == 31
    assert deal_out(raw, 2, "invoice").rdd.getNumPartitions() == 1


def lines_read(df) -> int:
    """How often a report's plan reads the raw lines again."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("loaded_at")


def test_contracts_stage_the_lines_once(spark, tmp_path):
    raw_df(spark, [raw_line(), raw_line("2")]).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    checks = run_contracts(spark, str(tmp_path))
    assert lines_read(checks) == 0  # all three layers come from stored staging
    assert checks.where("passed").count() == 11


def test_stockouts_compute_the_fact_once(spark, tmp_path):
    raw_df(spark, [raw_line(), raw_line("2")]).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    assert lines_read(suspected_stockouts(spark, str(tmp_path))) == 0


def test_latest_descriptions_are_found_without_sorting_the_lines(spark):
    state = description_state(raw_df(spark, [raw_line()]).withColumn("is_stock_item", F.lit(True)))
    plan = state._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert "HashAggregate(keys=[stock_code" in [node for node in plan if "Aggregate(" in node][-1]
