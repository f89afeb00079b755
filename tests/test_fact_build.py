"""The stored fact is built with lines dealt out by its own grain."""

from __future__ import annotations

from tillroll.plans import build
from tillroll.plans.store import LayerStore
from tillroll.schemas import FACT_TABLE
from tests.rows import raw_df, raw_line


def test_fact_build_shuffles_lines_once(spark, tmp_path, monkeypatch):
    plans = []

    def write(store, df, table):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        store.write(df, table)

    monkeypatch.setattr(build, "write_monthly", write)
    store = LayerStore(spark, str(tmp_path / "store"))
    build.build_staging(store, raw_df(spark, [raw_line(), raw_line("101"), raw_line("C102")]))
    build.build_daily_fact(store)
    assert plans[0].count("Exchange hashpartitioning") == 1
    row = store.read(FACT_TABLE).first()
    assert (row["total_quantity"], row["transaction_count"], row["return_count"]) == (2, 2, 1)
