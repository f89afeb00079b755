"""Many small files that arrive together are loaded in few micro-batches."""

from __future__ import annotations

from tillroll.plans.store import LayerStore
from tillroll.schemas import RAW_TABLE
from tillroll.streaming.landing import BATCHES_TABLE, ingest_stream, landing_stream


def test_small_landing_files_share_a_micro_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(6):  # made-up exports
        (landing / f"{i}.csv").write_text(
            "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
            f"{i},A,CUP,1,2025-03-01 09:30:00,1.5,7,France\n"
        )
    store = LayerStore(spark, str(tmp_path / "store"))
    files = landing_stream(spark, str(landing), bytes_per_batch=1_000_000)
    ingest_stream(files, store, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r["invoice"] for r in store.read(RAW_TABLE).collect()) == list("012345")
    assert store.read(BATCHES_TABLE).count() == 1
