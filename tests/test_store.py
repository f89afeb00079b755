"""Versioned layer store: atomic replace, appends, adoption and multi-table switches."""

from __future__ import annotations

import pytest
from tillroll.plans.scratch import new_warehouse
from tillroll.plans.store import LayerStore


def values(df):
    return sorted(r[0] for r in df.collect())


def test_replace_append_and_failed_write_keeps_old_rows(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-store"))
    store.write(spark.range(3), "a.t")
    store.append(spark.range(10, 12), "a.t")
    assert values(store.read("a.t")) == [0, 1, 2, 10, 11]
    failing = spark.range(5).selectExpr("raise_error('stop') AS id")
    with pytest.raises(Exception):
        store.write(failing, "a.t")
    assert values(store.read("a.t")) == [0, 1, 2, 10, 11]
    store.write(spark.range(2), "a.t")
    assert values(store.read("a.t")) == [0, 1]


def test_uncommitted_part_is_invisible_and_missing_table_raises(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-store2"))
    with pytest.raises(FileNotFoundError):
        store.read("b.t")
    store.write_part(spark.range(4), "b.t")
    assert not store.exists("b.t")


def test_tables_switch_together_or_not_at_all(spark):
    store = LayerStore(spark, new_warehouse(spark, "test-store3"))
    reader = LayerStore(spark, store.root)
    with store.together():
        store.write(spark.range(1), "c.x")
        store.write(spark.range(2), "c.y")
        assert values(store.read("c.x")) == [0] and not reader.exists("c.x")
    assert values(reader.read("c.x")) == [0] and values(reader.read("c.y")) == [0, 1]
    with pytest.raises(KeyError), store.together():
        store.append(spark.range(5), "c.x")
        raise KeyError
    assert values(store.read("c.x")) == [0]


def test_adopt_external_table(spark, sf_small):
    store = LayerStore(spark, new_warehouse(spark, "test-store4"))
    store.adopt("raw.t", [f"{sf_small}/region.parquet"])
    assert store.read("raw.t").count() == spark.read.parquet(f"{sf_small}/region.parquet").count()
