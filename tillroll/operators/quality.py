"""Data-quality contracts and checks.

Contracts are built from four generic rule kinds that work on any DataFrame:
non-empty, not-null, row predicate and unique key.  All rules of one table are
evaluated in a single aggregate (one scan), and each rule becomes one result
row `(table, check_name, passed, message)`.  A predicate that is NULL is not a
violation: rules count the rows that match the bad condition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.clock import wall_clock
from tillroll.schemas import DIM_TABLE, FACT_TABLE, LINE_COLUMNS, RAW_TABLE, STAGING_TABLE


class ContractFailure(RuntimeError):
    """Raised when a gate finds a failed contract or check."""


@dataclass(frozen=True)
class Rule:
    """One contract: aggregate expressions over the table and how to read them.

    `measures` are aggregate columns computed over the table; `passed` and
    `message` are expressions over those measures (referenced by name).
    """

    name: str
    measures: dict[str, Column]
    passed: Column
    message: Column


def non_empty(name: str = "row_count") -> Rule:
    n = f"{name}__rows"
    return Rule(
        name,
        {n: F.count(F.lit(1))},
        F.col(n) > 0,
        F.when(F.col(n) > 0, F.concat(F.lit("rows found: "), F.col(n).cast("string"))).otherwise(
            F.lit("no rows found")
        ),
    )


def not_null(name: str, columns: list[str], pass_message: str) -> Rule:
    measures = {f"{name}__{c}": F.count_if(F.col(c).isNull()) for c in columns}
    bad = [
        F.when(F.col(k) > 0, F.concat(F.lit(f"{c}: "), F.col(k).cast("string"), F.lit(" missing")))
        for k, c in zip(measures, columns)
    ]
    total = sum((F.col(k) for k in measures), F.lit(0))
    return Rule(
        name,
        measures,
        total == 0,
        F.when(total == 0, F.lit(pass_message)).otherwise(F.concat_ws("; ", *bad)),
    )


def row_predicate(name: str, bad_row: Column, pass_message: str, fail_suffix: str) -> Rule:
    n = f"{name}__bad"
    return Rule(
        name,
        {n: F.count_if(bad_row)},
        F.col(n) == 0,
        F.when(F.col(n) == 0, F.lit(pass_message)).otherwise(
            F.concat(F.col(n).cast("string"), F.lit(fail_suffix))
        ),
    )


def unique_key(name: str, key: Column, label: str, fail_suffix: str) -> Rule:
    """Rows must equal distinct key values; `count_distinct` skips a NULL key.

    Wrap several columns in a struct so that tuples holding NULLs still count.
    """
    rows, distinct = f"{name}__rows", f"{name}__distinct"
    surplus = F.col(rows) - F.col(distinct)
    return Rule(
        name,
        {rows: F.count(F.lit(1)), distinct: F.count_distinct(key)},
        surplus == 0,
        F.when(
            surplus == 0,
            F.concat(F.lit(f"{label} ("), F.col(rows).cast("string"), F.lit(" rows)")),
        ).otherwise(F.concat(surplus.cast("string"), F.lit(fail_suffix))),
    )


def evaluate(df: DataFrame, table: str, rules: list[Rule]) -> DataFrame:
    """All rules of one table in one aggregate, then one result row per rule."""
    measures = {}
    for r in rules:
        measures.update(r.measures)
    agg = df.agg(*[c.alias(k) for k, c in measures.items()])
    results = F.array(
        *[
            F.struct(
                F.lit(table).alias("table"),
                F.lit(r.name).alias("check_name"),
                r.passed.alias("passed"),
                r.message.alias("message"),
            )
            for r in rules
        ]
    )
    return agg.select(F.inline(results))


def staging_rules() -> list[Rule]:
    return [
        non_empty(),
        not_null(
            "not_null_core",
            ["invoice", "stock_code", "quantity", "invoice_date", "price", "country"],
            "required columns are filled",
        ),
        row_predicate("positive_price", F.col("price") < 0, "no price below zero", " lines priced below zero"),
        row_predicate(
            "valid_customer_id",
            F.col("customer_id") <= 0,
            "customer numbers are positive",
            " lines with a customer number of zero or less",
        ),
        not_null("boolean_flags_not_null", ["is_return", "is_stock_item"], "both flags are set"),
    ]


def fact_rules() -> list[Rule]:
    return [
        non_empty(),
        unique_key(
            "grain_uniqueness",
            F.struct("stock_code", "sale_date", "country"),
            "one row per product, day and country",
            " surplus rows for their product, day and country",
        ),
        row_predicate(
            "non_negative_quantities",
            (F.col("total_quantity") < 0) | (F.col("return_quantity") < 0),
            "no quantity below zero",
            " rows hold a quantity below zero",
        ),
        row_predicate(
            "non_negative_revenue",
            (F.col("total_revenue") < 0) | (F.col("return_revenue") < 0),
            "no revenue below zero",
            " rows hold revenue below zero",
        ),
    ]


def dim_rules() -> list[Rule]:
    return [
        unique_key("primary_key_unique", F.col("stock_code"), "one row per product", " surplus product rows"),
        row_predicate(
            "date_ordering",
            F.col("first_seen") > F.col("last_seen"),
            "no product ends before it starts",
            " products end before they start",
        ),
    ]


def run_contracts(staging: DataFrame, fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The eleven contracts on staging, fact and dimension: three scans, eleven rows."""
    return (
        evaluate(staging, STAGING_TABLE, staging_rules())
        .unionByName(evaluate(fact, FACT_TABLE, fact_rules()))
        .unionByName(evaluate(dim, DIM_TABLE, dim_rules()))
    )


def require_all_passed(results: DataFrame) -> list:
    """Collect the (few) result rows and raise if any check failed; all checks run first."""
    rows = results.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['table']}.{r['check_name']}: {r['message']}" for r in failed)
        raise ContractFailure(f"{len(failed)} of {len(rows)} checks failed: {detail}")
    return rows


def require_rows(df: DataFrame, what: str) -> None:
    """Refuse to build from an empty input."""
    if df.isEmpty():
        raise ContractFailure(f"{what} is empty; build the layer below it first")


def contract_violations(fact: DataFrame) -> DataFrame:
    """Fact rows breaking the non-negative contracts, one row per broken check."""
    cols = ["stock_code", "sale_date", "country"]
    money = ["total_quantity", "total_revenue", "return_quantity", "return_revenue"]
    checks = F.array(
        F.when(
            (F.col("total_quantity") < 0) | (F.col("return_quantity") < 0), F.lit("non_negative_quantities")
        ),
        F.when(
            (F.col("total_revenue") < 0) | (F.col("return_revenue") < 0), F.lit("non_negative_revenue")
        ),
    )
    exploded = fact.select(*cols, *money, F.explode(checks).alias("check_name"))
    return exploded.where(F.col("check_name").isNotNull()).select(*cols, "check_name", *money)


def duplicate_keys(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key tuples occurring in more than one row (NULL equal to NULL), with their count `n`."""
    k = LINE_COLUMNS if keys is None else keys
    return df.groupBy(*k).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def raw_duplicate_report(raw: DataFrame) -> DataFrame:
    """Per source file: complete raw rows and the rows staging drops as repeats.

    Within a group of identical lines the kept row is the earliest loaded, then
    the smallest file name.  Rows are first counted per (line, load, file), so
    the ranking window sees at most one row per load of a line, however many
    verbatim copies a hot line has.  Lines are dealt out by invoice, which serves
    both the counts and the window with one shuffle.
    """
    from pyspark.sql import Window

    from tillroll.operators.staging import drop_incomplete

    per_load = (
        drop_incomplete(raw)
        .repartition("invoice")
        .groupBy(*LINE_COLUMNS, "loaded_at", "source_file")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    w = Window.partitionBy(*LINE_COLUMNS).orderBy("loaded_at", "source_file")
    ranked = per_load.withColumn("first", F.row_number().over(w) == 1)
    return ranked.groupBy("source_file").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.col("cnt") - F.when(F.col("first"), 1).otherwise(0)).alias("repeat_rows"),
    )


def incomplete_line_report(raw: DataFrame) -> DataFrame:
    """Raw rows staging drops as incomplete, per missing required column, plus '*' for any."""
    from tillroll.operators.staging import incomplete_condition
    from tillroll.schemas import REQUIRED_LINE_COLUMNS

    counts = [(c, F.count_if(F.col(c).isNull())) for c in REQUIRED_LINE_COLUMNS]
    counts.append(("*", F.count_if(incomplete_condition())))
    agg = raw.agg(*[expr.alias(f"n{i}") for i, (_, expr) in enumerate(counts)])
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
            for i, (name, _) in enumerate(counts)
        ]
    )
    return agg.select(F.inline(rows))


def freshness_check(raw: DataFrame, as_of: dt.datetime | None = None, max_lag_hours: float = 48.0) -> DataFrame:
    """Is the newest invoice within `max_lag_hours` of `as_of` (default: the latest load time)?"""
    agg = raw.agg(F.max("invoice_date").alias("latest_invoice_date"), F.max("loaded_at").alias("latest_loaded_at"))
    moment = F.col("latest_loaded_at") if as_of is None else wall_clock(as_of)
    threshold = moment - F.make_dt_interval(secs=F.lit(float(max_lag_hours) * 3600.0))
    passed = F.coalesce(F.col("latest_invoice_date") >= threshold, F.lit(False))
    message = F.when(
        F.col("latest_invoice_date").isNull(), F.lit("no invoice dates")
    ).otherwise(
        F.concat(
            F.lit("latest invoice "),
            F.col("latest_invoice_date").cast("string"),
            F.lit(", allowed from "),
            threshold.cast("string"),
        )
    )
    return agg.select(
        F.lit(RAW_TABLE).alias("table"),
        F.lit("freshness").alias("check_name"),
        passed.alias("passed"),
        message.alias("message"),
        "latest_invoice_date",
        "latest_loaded_at",
    )


def allowed_values_check(df: DataFrame, table: str, column: str, allowed: list[str]) -> DataFrame:
    """Rows whose value is not NULL and not exactly one of `allowed`."""
    bad = F.count_if(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
    agg = df.agg(bad.alias("bad_rows"))
    return agg.select(
        F.lit(table).alias("table"),
        F.lit(f"allowed_values_{column}").alias("check_name"),
        (F.col("bad_rows") == 0).alias("passed"),
        F.when(F.col("bad_rows") == 0, F.lit(f"all {column} values allowed")).otherwise(
            F.concat(F.col("bad_rows").cast("string"), F.lit(f" rows with {column} outside the allowed set"))
        ).alias("message"),
        "bad_rows",
    )


def reconcile_layers(staging: DataFrame, fact: DataFrame, dim: DataFrame, features: DataFrame) -> DataFrame:
    """Quantities and row counts conserved from staging through fact and dimension to features.

    Each layer is aggregated once into one row; the four rows are unioned into
    a single plan, so shared layers are computed once, and the small result is
    turned into the four checks.
    """
    zero = F.lit(0).cast("long")
    items = staging.where(F.col("is_stock_item"))
    measures = ["sale", "ret", "rows", "products"]

    def row(df: DataFrame, layer: str, **cols) -> DataFrame:
        exprs = [cols.get(m, F.lit(None).cast("long")).cast("long").alias(m) for m in measures]
        return df.agg(*exprs).withColumn("layer", F.lit(layer))

    parts = (
        row(items, "staging",
            sale=F.coalesce(F.sum(F.when(~F.col("is_return"), F.col("quantity").cast("long"))), zero),
            ret=F.coalesce(F.sum(F.when(F.col("is_return"), F.abs(F.col("quantity")).cast("long"))), zero))
        .unionByName(row(fact, "fact",
                         sale=F.coalesce(F.sum(F.col("total_quantity").cast("long")), zero),
                         ret=F.coalesce(F.sum(F.col("return_quantity").cast("long")), zero),
                         rows=F.count(F.lit(1)),
                         products=F.count_distinct("stock_code")))
        .unionByName(row(features, "features", rows=F.count(F.lit(1))))
        .unionByName(row(dim, "dim", rows=F.count(F.lit(1))))
    )
    got = {r["layer"]: r for r in parts.collect()}
    pairs = [
        ("sale_quantity", got["staging"]["sale"], got["fact"]["sale"]),
        ("return_quantity", got["staging"]["ret"], got["fact"]["ret"]),
        ("feature_rows", got["fact"]["rows"], got["features"]["rows"]),
        ("dim_products", got["fact"]["products"], got["dim"]["rows"]),
    ]
    rows = [(name, int(e), int(a), e == a) for name, e, a in pairs]
    return staging.sparkSession.createDataFrame(
        rows, "check_name string, expected bigint, actual bigint, passed boolean"
    )
