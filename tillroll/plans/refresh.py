"""The whole warehouse brought up to date in one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import customer_id_text, is_plain_integer
from tillroll.operators.model import evaluate_baseline
from tillroll.operators.quality import run_contracts
from tillroll.plans.build import CONTRACT_RESULTS_TABLE, build_all
from tillroll.plans.ingest import load_files
from tillroll.plans.store import LayerStore
from tillroll.schemas import DIM_TABLE, FACT_TABLE, FEATURES_TABLE, RAW_TABLE, STAGING_TABLE

MALFORMED_TABLE = "raw.malformed_lines"
EVALUATION_TABLE = "models.baseline_evaluation"


def is_malformed() -> Column:
    """A customer number that is neither blank nor a whole number of 32 bits, so staging would fail on it."""
    text = customer_id_text("customer_id")
    return text.isNotNull() & ~is_plain_integer(text)


def refresh_from_exports(store: LayerStore, files: DataFrame) -> None:
    """Load all export files, rebuild the layers, check them and train the baseline.

    Malformed lines stay in the raw table, are listed in a table of their own and take no part in the
    layers.  Failed contracts are recorded and don't stop the run.  All tables switch together at the end,
    so a run that is stopped or refused (such as for a repeated product) leaves the warehouse as it was,
    and can be started again without loading a file twice.
    """
    with store.together():
        load_files(store, files, mode="append")
        raw = store.read(RAW_TABLE)
        store.write(raw.where(is_malformed()), MALFORMED_TABLE)
        build_all(store, raw.where(~is_malformed()))
        checks = run_contracts(store.read(STAGING_TABLE), store.read(FACT_TABLE), store.read(DIM_TABLE))
        store.write(checks, CONTRACT_RESULTS_TABLE)
        record, _, _ = evaluate_baseline(store.read(FEATURES_TABLE))
        store.write(record, EVALUATION_TABLE)
