"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every function reads the tables it needs from `data_dir` (Parquet files named
after the tables) and returns the job's result as a DataFrame.  Jobs that
store layers write them to a fresh warehouse under the shared checkpoint
folder.  Layers that a report only reads are composed lazily, so Catalyst
optimises the whole chain from the raw scan to the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.schema import enforce
from tillroll.functions.text import customer_id_text, is_plain_integer
from tillroll.operators import (
    approx,
    baskets,
    demand_model,
    load_history,
    model,
    planning,
    prior_features,
    quality,
    registry,
    reports,
    restatement,
    stock_history,
)
from tillroll.operators.features import product_daily_features
from tillroll.operators.marts import daily_fact, product_dim
from tillroll.operators.staging import stage_lines
from tillroll.plans import build, ingest, refresh, removal
from tillroll.plans.scratch import ensure_checkpoint_dir, new_warehouse, stored
from tillroll.plans.store import LayerStore
from tillroll.schemas import DIM_TABLE, FACT_TABLE, FEATURES_TABLE, LINE_COLUMNS, RAW_TABLE, STAGING_TABLE
from tillroll.sources import landing
from tillroll.sources.tables import read_invoice_lines, read_table, table_path

QUARANTINE_TABLE = "raw.quarantine"
FORECAST_TABLE = "forecasts.next_week"
POINT_IN_TIME_TABLE = "features.point_in_time"
#: Most iterations of the iterative fit.
MAX_ITERATIONS = 10_000


class Layers:
    """The four layers over one raw table, composed lazily and shared between reports."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = read_invoice_lines(spark, data_dir)
        self.staging = stage_lines(self.raw)
        self.fact = daily_fact(self.staging)
        self.dim = product_dim(self.staging)
        self.features = product_daily_features(self.fact, self.dim)


def _store(spark: SparkSession, name: str) -> LayerStore:
    return LayerStore(spark, new_warehouse(spark, name))


# Layer builds -------------------------------------------------------------


def build_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw invoice lines into a fresh warehouse; returns the stored staging table."""
    store = _store(spark, "build_staging")
    build.build_staging(store, read_invoice_lines(spark, data_dir))
    return store.read(STAGING_TABLE)


def build_daily_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, then build and store the daily product sales fact; returns the stored fact."""
    store = _store(spark, "build_daily_fact")
    build.build_staging(store, read_invoice_lines(spark, data_dir))
    build.build_daily_fact(store)
    return store.read(FACT_TABLE)


def build_product_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, then build and store the product dimension; returns the stored dimension."""
    store = _store(spark, "build_product_dim")
    build.build_staging(store, read_invoice_lines(spark, data_dir))
    build.build_product_dim(store)
    return store.read(DIM_TABLE)


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every layer and return the stored feature table."""
    store = _store(spark, "build_features")
    build.build_all(store, read_invoice_lines(spark, data_dir))
    return store.read(FEATURES_TABLE)


def build_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four layers from the raw table; one row count per layer plus dropped rows."""
    return build.build_all(_store(spark, "build_all"), read_invoice_lines(spark, data_dir))


def gated_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and marts, run the contracts, rebuild features only if all pass.

    Returns the stored contract results; `build.run_gated_build` is the variant
    that fails the job when a contract failed.
    """
    return build.gated_build(_store(spark, "gated_build"), read_invoice_lines(spark, data_dir)).results


# Lazily composed features -------------------------------------------------


def features_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed from the raw lines without storing the layers."""
    return Layers(spark, data_dir).features


# Reports ------------------------------------------------------------------


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the feature table: rows, date range, distinct dates, products and countries."""
    return reports.dataset_profile(Layers(spark, data_dir).features)


def service_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service lines (postage, fees, adjustments) left out of the marts, per normalised code."""
    return reports.service_line_summary(Layers(spark, data_dir).staging)


def returns_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and money sold and returned per product over all history, and the share returned."""
    return reports.returns_rate_by_product(Layers(spark, data_dir).fact)


def weekly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales and returns per product and country, invoices counted over the whole week."""
    return reports.weekly_product_sales(Layers(spark, data_dir).staging)


def monthly_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, returns, products sold and sale invoices per country, for trading reports."""
    layers = Layers(spark, data_dir)
    return reports.monthly_country_sales(layers.fact, layers.staging)


def top_products_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k products with the highest sales revenue in each country."""
    return reports.top_products_per_country(Layers(spark, data_dir).fact, k)


def rolling_7d_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day rolling means per series, idle days counting as zero."""
    return reports.rolling_7d_calendar(Layers(spark, data_dir).fact)


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per country across all products, for country-level demand series."""
    return reports.country_daily_totals(Layers(spark, data_dir).fact)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days, span and longest gap of each product-country series, to judge forecastability."""
    return reports.series_profile(Layers(spark, data_dir).fact)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per staged invoice, for basket analysis."""
    return reports.invoice_totals(Layers(spark, data_dir).staging)


def product_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned description each product carried, to review renames and conflicts."""
    return reports.product_description_variants(Layers(spark, data_dir).staging)


def new_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by the month they first sold, and how many still sell in the latest month."""
    return reports.new_products_by_month(Layers(spark, data_dir).dim)


def dormant_products(spark: SparkSession, data_dir: str, n_days: int = 90) -> DataFrame:
    """Products idle for more than `n_days` before the latest activity, for inventory review."""
    return reports.dormant_products(Layers(spark, data_dir).dim, n_days)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lowest, highest, modal and distinct unit prices of each product's sale lines."""
    return reports.product_price_history(Layers(spark, data_dir).staging)


def customer_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer, stock-item lines, invoices, units sold and returned, and the return rate."""
    return reports.customer_return_summary(Layers(spark, data_dir).staging)


def late_line_report(spark: SparkSession, data_dir: str, lag_days: int = 2) -> DataFrame:
    """Per load, how many lines arrived late and how late, to size reprocessing of past days."""
    return reports.late_line_report(read_invoice_lines(spark, data_dir), lag_days)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per source file and sheet with their load times, as the load reports them."""
    return reports.source_row_counts(read_invoice_lines(spark, data_dir))


def unusual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load's measures beside their range over the loads before it."""
    return load_history.unusual_loads(read_invoice_lines(spark, data_dir))


def restatement_report(spark: SparkSession, data_dir: str,
                       published_at: dt.datetime = dt.datetime(2025, 11, 1)) -> DataFrame:
    """Daily figures that changed after `published_at` through lines loaded later."""
    return restatement.restatement_report(read_invoice_lines(spark, data_dir), published_at)


# Baskets and planning -----------------------------------------------------


def products_bought_together(spark: SparkSession, data_dir: str, min_invoices: int = 10) -> DataFrame:
    """Pairs of products that at least `min_invoices` invoices hold both of, to plan stock and promotions."""
    held = stored(baskets.invoice_products(Layers(spark, data_dir).staging), "invoice_products")
    sizes = stored(baskets.invoices_per_product(held), "invoices_per_product")
    return baskets.products_bought_together(held, sizes, min_invoices)


def returns_by_original_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units by the day the goods were sold, so that demand can be corrected on that day."""
    return baskets.returns_by_original_sale(Layers(spark, data_dir).staging)


def reorder_points(spark: SparkSession, data_dir: str, lead_days: int = 7, z: float = 1.65) -> DataFrame:
    """The stock level at which to reorder each product, from its demand history."""
    return planning.reorder_points(Layers(spark, data_dir).fact, lead_days, z)


def inventory_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in classes A, B and C by their part in total revenue."""
    return planning.inventory_classes(Layers(spark, data_dir).fact)


def replay_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product's stock would have done lately, had it been reordered at its reorder point."""
    return stock_history.replay_reorder_points(stored(Layers(spark, data_dir).fact, "replay_fact"))


def suspected_stockouts(spark: SparkSession, data_dir: str, max_chance: float = 0.0005) -> DataFrame:
    """Stretches in which a product sold nothing although it normally would have."""
    return stock_history.suspected_stockouts(stored(Layers(spark, data_dir).fact, "stockout_fact"), max_chance)


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every product and country in the seven days after the data ends; returns the stored forecast."""
    store = _store(spark, "forecast_next_week")
    fact = stored(Layers(spark, data_dir).fact, "forecast_fact")
    store.write(planning.forecast_next_week(fact), FORECAST_TABLE)
    return store.read(FORECAST_TABLE)


def build_point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of each day from earlier days only, stored as a full refresh; returns the stored table."""
    store = _store(spark, "build_point_in_time_features")
    features = prior_features.point_in_time_features(Layers(spark, data_dir).fact)
    checked = enforce(features, prior_features.POINT_IN_TIME_SCHEMA, POINT_IN_TIME_TABLE)
    build.write_monthly(store, checked, POINT_IN_TIME_TABLE)
    return store.read(POINT_IN_TIME_TABLE)


def backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand model tested month by month, each time trained on earlier days only."""
    return prior_features.backtest_by_month(build_point_in_time_features(spark, data_dir))


# Approximate variants -----------------------------------------------------


def approx_daily_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sale and return invoice counts per grain from hashed invoice keys."""
    return approx.approx_daily_invoice_counts(Layers(spark, data_dir).staging)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries each product sold in, counted over hashed country keys."""
    return approx.approx_product_reach(Layers(spark, data_dir).staging)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table profile with distinct counts over hashed keys and exact rows and range."""
    return approx.approx_profile(Layers(spark, data_dir).features)


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-split cutoff picked by a quantile sketch over the distinct sale dates."""
    return approx.approx_split_cutoff(Layers(spark, data_dir).features)


def approx_hot_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of the stock-item lines, which skew per-product work."""
    return approx.approx_hot_products(Layers(spark, data_dir).staging, share)


# Quality ------------------------------------------------------------------


def run_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven contracts; `quality.require_all_passed` turns a failure into a job failure.

    Staging is stored first, as the checks on all three layers read it.
    """
    staging = stored(Layers(spark, data_dir).staging, "checked_staging")
    return quality.run_contracts(staging, build.fact_of_stored(staging), product_dim(staging))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that break the non-negative contracts, one row per broken check."""
    return quality.contract_violations(Layers(spark, data_dir).fact)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging line tuples that occur more than once after cleaning."""
    return quality.duplicate_keys(Layers(spark, data_dir).staging, LINE_COLUMNS)


def raw_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, complete raw rows and the rows staging drops as repeats."""
    return quality.raw_duplicate_report(read_invoice_lines(spark, data_dir))


def incomplete_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows staging drops as incomplete, per missing required column."""
    return quality.incomplete_line_report(read_invoice_lines(spark, data_dir))


def freshness_check(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                    max_lag_hours: float = 48.0) -> DataFrame:
    """Whether the newest invoice is within `max_lag_hours` of `as_of` (default: the latest load)."""
    return quality.freshness_check(read_invoice_lines(spark, data_dir), as_of, max_lag_hours)


def allowed_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry's leakage risk must be one of none, low, medium, high."""
    return quality.allowed_values_check(
        read_table(spark, data_dir, "feature_registry"),
        "feature_registry",
        "leakage_risk",
        ["none", "low", "medium", "high"],
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantities and row counts conserved from staging through fact and dimension to features."""
    layers = Layers(spark, data_dir)
    return quality.reconcile_layers(layers.staging, layers.fact, layers.dim, layers.features)


def audit_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry audit; `registry.require_registered_features` fails the job on a missing feature."""
    return registry.audit_registry(read_table(spark, data_dir, "feature_registry"), Layers(spark, data_dir).features)


# Model --------------------------------------------------------------------


def _stored_features(spark: SparkSession, data_dir: str, prior_window: bool = False) -> DataFrame:
    """Features computed once and checkpointed to the shared folder, for the passes of training."""
    ensure_checkpoint_dir(spark)
    layers = Layers(spark, data_dir)
    if prior_window:
        feats = product_daily_features(layers.fact, layers.dim, start=-7, end=-1, empty_as_zero=True)
    else:
        feats = layers.features
    return feats.checkpoint(eager=True)


def train_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on the time split; the evaluation record is stored as JSON and returned."""
    record, _, _ = model.evaluate_baseline(_stored_features(spark, data_dir))
    path = f"{new_warehouse(spark, 'train_baseline')}/model_evaluation"
    model.write_evaluation(record, path)
    return spark.read.schema(model.EVALUATION_SCHEMA).json(path)


def train_baseline_prior_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline with rolling means over earlier rows only and no same-day revenue or price."""
    feats = _stored_features(spark, data_dir, prior_window=True)
    record, _, _ = model.evaluate_baseline(feats, model.PRIOR_WINDOW_FEATURES)
    return record


def train_nonlinear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of a line with boosted trees for the days after the cutoff, from features known before each day.

    An evaluation record with the errors of this and of two simpler forecasts is stored as JSON.
    """
    ensure_checkpoint_dir(spark)
    labelled, method, _, _ = model.split_features(build_point_in_time_features(spark, data_dir))
    rows = stored(demand_model.demand_inputs(labelled), "demand_inputs")
    fitted = demand_model.fit_demand(rows.where("side = 'train'").drop("side"))
    forecasts = stored(demand_model.forecast_demand(fitted, rows.where("side = 'test'")), "demand_forecasts")
    record = demand_model.forecast_errors(forecasts).withColumn("split_method", F.lit(method))
    model.write_evaluation(record, f"{new_warehouse(spark, 'train_nonlinear_model')}/model_evaluation")
    return forecasts.select("stock_code", "sale_date", "country", "total_quantity", "predicted_quantity")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row labelled train or test by the baseline's date cutoff."""
    feats = _stored_features(spark, data_dir)
    cutoff = model.split_cutoff(feats)
    if cutoff is None:
        raise ValueError("a time split needs at least two distinct sale dates")
    return model.time_split(feats, cutoff).select(
        "stock_code", "sale_date", "country", "side", F.lit(cutoff).alias("cutoff_date")
    )


def random_split(spark: SparkSession, data_dir: str, on_date: dt.date | None = None) -> DataFrame:
    """Exact-size seeded split of the feature rows of one date (default: the latest)."""
    feats = Layers(spark, data_dir).features
    day = F.lit(on_date) if on_date is not None else feats.select(F.max("sale_date")).scalar()
    rows = feats.where(F.col("sale_date") == day).select("stock_code", "sale_date", "country")
    return model.random_split(rows).select("stock_code", "sale_date", "country", "side")


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row scored by the model fitted on the training rows."""
    _, _, scored = model.evaluate_baseline(_stored_features(spark, data_dir))
    return scored.select(
        "stock_code", "sale_date", "country", "side",
        F.col("label").cast("int").alias("actual"), "prediction",
    )


def fit_linear_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline fitted by L-BFGS iterations instead of the normal equations; test rows scored.

    Raises an error if the fit has not converged within `MAX_ITERATIONS`.
    """
    feats = _stored_features(spark, data_dir)
    labelled, _, _, _ = model.split_features(feats)
    train = labelled.where(F.col("side") == "train")
    fitted = model.fit_linear(train, model.BASELINE_FEATURES, solver="l-bfgs", max_iter=MAX_ITERATIONS, tol=1e-12)
    model.require_converged(fitted, MAX_ITERATIONS)
    test = labelled.where(F.col("side") == "test")
    return model.predict(fitted, test, model.BASELINE_FEATURES).select(
        "stock_code", "sale_date", "country", F.col("label").cast("int").alias("actual"), "prediction"
    )


# Landing files ------------------------------------------------------------


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every waiting CSV file as text cells, for inspection."""
    return landing.scan_csv(read_table(spark, data_dir, "landing_files"))


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each waiting file's format, header style, records, load status and earlier duplicate."""
    return landing.file_manifest(read_table(spark, data_dir, "landing_files"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that would fail typing or staging, stored beside the raw table."""
    store = _store(spark, "quarantine_bad_lines")
    store.write(landing.quarantine_bad_lines(read_table(spark, data_dir, "landing_files")), QUARANTINE_TABLE)
    return store.read(QUARANTINE_TABLE)


def ingest_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safe-mode load of the waiting CSV files into a new raw table, with a stored report; returns the raw table."""
    store = _store(spark, "ingest_landing_csv")
    ingest.load_files(store, read_table(spark, data_dir, "landing_files"), mode="safe")
    return store.read(RAW_TABLE)


def _store_with_raw(spark: SparkSession, data_dir: str, name: str) -> LayerStore:
    """A fresh warehouse whose raw table is the existing `invoice_lines`, adopted without copying."""
    store = _store(spark, name)
    store.adopt(RAW_TABLE, [table_path(data_dir, "invoice_lines")])
    return store


def ingest_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to the existing raw table; returns the raw table afterwards."""
    store = _store_with_raw(spark, data_dir, "ingest_append")
    ingest.load_files(store, read_table(spark, data_dir, "landing_files"), mode="append")
    return store.read(RAW_TABLE)


def ingest_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the existing raw table's rows with the landing files in one atomic switch."""
    store = _store_with_raw(spark, data_dir, "ingest_replace")
    ingest.load_files(store, read_table(spark, data_dir, "landing_files"), mode="replace")
    return store.read(RAW_TABLE)


def _all_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [read_table(spark, data_dir, name).select("path", "content") for name in ("landing_files", "landing_workbooks")]
    return tables[0].unionByName(tables[1])


def load_mixed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every waiting CSV file, workbook and zipped workbook to a raw table; returns the raw table."""
    store = _store(spark, "load_mixed_exports")
    ingest.load_files(store, _all_exports(spark, data_dir), mode="append")
    return store.read(RAW_TABLE)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What that load brought in: rows per file and sheet, the total, and why each rejected file was left out."""
    return ingest.load_files(_store(spark, "load_report"), _all_exports(spark, data_dir), mode="append")


# Changes of the whole warehouse -------------------------------------------


def refresh_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every waiting export, rebuild all layers, check them and retrain; returns the feature table."""
    store = _store_with_raw(spark, data_dir, "refresh_from_exports")
    refresh.refresh_from_exports(store, _all_exports(spark, data_dir))
    return store.read(FEATURES_TABLE)


def retract_source_file(spark: SparkSession, data_dir: str, source_file: str | None = None) -> DataFrame:
    """Back out one source file (default: the CSV file with the most rows); returns the feature table."""
    store = _store_with_raw(spark, data_dir, "retract_source_file")
    raw = store.read(RAW_TABLE)
    build.build_all(store, raw)
    if source_file is None:
        sizes = raw.where("source_sheet = 'csv'").groupBy("source_file").count()
        largest = sizes.orderBy(F.desc("count"), "source_file").first()
        source_file = largest["source_file"] if largest else ""
    removal.retract_source_file(store, source_file)
    return store.read(FEATURES_TABLE)


def erase_customers(spark: SparkSession, data_dir: str, numbers: list[int] | None = None) -> DataFrame:
    """Erase customer numbers (default: the most frequent one) everywhere; returns the staging table."""
    store = _store(spark, "erase_customers")
    store.write(read_invoice_lines(spark, data_dir), RAW_TABLE)
    raw = store.read(RAW_TABLE)
    build.build_all(store, raw)
    if numbers is None:
        text = customer_id_text("customer_id")
        counted = raw.where(is_plain_integer(text)).groupBy(text.try_cast("int").alias("number")).count()
        numbers = [r["number"] for r in counted.orderBy(F.desc("count"), "number").take(1)]
    removal.erase_customers(store, numbers)
    return store.read(STAGING_TABLE).drop("staged_at")
