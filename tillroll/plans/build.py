"""Layer builds: each layer is computed from the stored layer below it and replaced atomically.

Every build is a full refresh, so rerunning any step, or the whole chain after
a stop at any point, ends with the same stored tables.  `build_all` switches all
layers at once, together with what later merges need to know.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.schema import DIM_SCHEMA, FACT_SCHEMA, FEATURES_SCHEMA, enforce
from tillroll.functions.text import sale_date
from tillroll.operators.features import product_daily_features
from tillroll.operators.marts import daily_fact, product_dim
from tillroll.operators.quality import ContractFailure, duplicate_keys, require_all_passed, run_contracts
from tillroll.operators.staging import deal_out, stage_lines
from tillroll.plans.merge_state import LINE_KEYS_TABLE, write_merge_state
from tillroll.plans.store import LayerStore
from tillroll.schemas import DIM_TABLE, FACT_TABLE, FEATURES_TABLE, RAW_TABLE, STAGING_TABLE

CONTRACT_RESULTS_TABLE = "quality.contract_results"


def sale_month(df: DataFrame):
    """The month folder of a fact or feature row."""
    return F.date_format(F.trunc(F.col("sale_date"), "month"), "yyyy-MM")


def require_unique(df: DataFrame, keys: list[str], table: str) -> None:
    """Fail if two rows have the same key."""
    repeated = duplicate_keys(df, keys).select(*keys).take(3)
    if repeated:
        raise ContractFailure(f"{table} would have repeated keys, such as {', '.join(str(tuple(r)) for r in repeated)}")


def write_monthly(store: LayerStore, df: DataFrame, table: str) -> None:
    """Replace a table keyed by sale_date with one folder per month."""
    store.publish({table: store.write_by_key(df, table, sale_month(df))})


def write_dimension(store: LayerStore, dim: DataFrame) -> None:
    """Replace the product dimension; one with a repeated `stock_code` is refused and the old one stays."""
    part = store.write_part(enforce(dim, DIM_SCHEMA, DIM_TABLE), DIM_TABLE)
    require_unique(store.spark.read.parquet(part), ["stock_code"], DIM_TABLE)
    store.publish({DIM_TABLE: [part]})


def _count(store: LayerStore, table: str) -> int:
    return store.read(table).count()


def _require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise ContractFailure(f"{what} is empty; refusing to build from it")


def build_staging(store: LayerStore, raw: DataFrame, staged_at: dt.datetime | None = None) -> dict:
    """Stage the raw lines and replace the staging table; an unparseable customer id fails the job
    before anything is committed.  Reports raw, staging and dropped row counts.

    If the store's layers take merges, what these know of the staged lines is replaced too."""
    with store.together():
        store.write(stage_lines(raw, staged_at), STAGING_TABLE)
        if store.exists(LINE_KEYS_TABLE):
            write_merge_state(store, raw)
    raw_rows = raw.count()
    staged = _count(store, STAGING_TABLE)
    return {"raw": raw_rows, "staging": staged, "dropped": raw_rows - staged}


def fact_of_stored(staging: DataFrame, n_lines: int | None = None) -> DataFrame:
    """The daily fact of stored staging lines, which are counted unless `n_lines` says about how many there are.

    Lines are dealt out by the fact's own grain, so that both of its aggregates need only this shuffle.
    """
    n = staging.count() if n_lines is None else n_lines
    return daily_fact(deal_out(staging, n, "stock_code", sale_date("invoice_date"), "country"))


def build_daily_fact(store: LayerStore) -> int:
    """Rebuild the daily fact from stored staging; refuses an empty staging table."""
    staging = store.read(STAGING_TABLE)
    _require_rows(staging, STAGING_TABLE)
    write_monthly(store, enforce(fact_of_stored(staging), FACT_SCHEMA, FACT_TABLE), FACT_TABLE)
    return _count(store, FACT_TABLE)


def build_product_dim(store: LayerStore) -> int:
    """Rebuild the product dimension from stored staging; refuses an empty staging table."""
    staging = store.read(STAGING_TABLE)
    _require_rows(staging, STAGING_TABLE)
    write_dimension(store, product_dim(staging))
    return _count(store, DIM_TABLE)


def build_features(store: LayerStore) -> int:
    """Rebuild the feature table from the stored fact and dimension; refuses an empty fact."""
    fact = store.read(FACT_TABLE)
    _require_rows(fact, FACT_TABLE)
    features = product_daily_features(fact, store.read(DIM_TABLE))
    write_monthly(store, enforce(features, FEATURES_SCHEMA, FEATURES_TABLE), FEATURES_TABLE)
    return _count(store, FEATURES_TABLE)


def layer_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(k, int(v)) for k, v in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_all(store: LayerStore, raw: DataFrame, staged_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild staging, fact, dimension and features in dependency order; six row counts.

    All tables are replaced in one switch at the end, so a stop at any point leaves
    the old ones, and rerunning from the raw table finishes the job.
    """
    with store.together():
        s = build_staging(store, raw, staged_at)
        counts = {
            RAW_TABLE: s["raw"],
            STAGING_TABLE: s["staging"],
            FACT_TABLE: build_daily_fact(store),
            DIM_TABLE: build_product_dim(store),
            FEATURES_TABLE: build_features(store),
            "staging.dropped": s["dropped"],
        }
    return layer_counts(store.spark, counts)


@dataclass
class GateResult:
    results: DataFrame
    passed: bool
    features_rebuilt: bool


def gated_build(store: LayerStore, raw: DataFrame, staged_at: dt.datetime | None = None) -> GateResult:
    """build_all with the quality gate between the marts and the features.

    Staging, fact and dimension are rebuilt, the eleven contracts run on them
    and their results are stored.  Features are rebuilt only if every contract
    passed; otherwise the feature table keeps its previous contents.
    """
    build_staging(store, raw, staged_at)
    build_daily_fact(store)
    build_product_dim(store)
    results = run_contracts(store.read(STAGING_TABLE), store.read(FACT_TABLE), store.read(DIM_TABLE))
    store.write(results, CONTRACT_RESULTS_TABLE)
    stored = store.read(CONTRACT_RESULTS_TABLE)
    passed = stored.where(~F.col("passed")).isEmpty()
    if passed:
        build_features(store)
    return GateResult(stored, passed, passed)


def run_gated_build(store: LayerStore, raw: DataFrame) -> list:
    """The gated build as a job: fails after recording the results when any contract failed."""
    result = gated_build(store, raw)
    return require_all_passed(result.results)
