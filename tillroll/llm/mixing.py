"""Interleave the documents of several sources by target weights (Pfair scheduling)."""

from __future__ import annotations

import heapq
import json
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import without

#: A mixture needs a weight for each source, so sources are few; more than this is an error.
MAX_SOURCES = 2_000


def deal_period(quotas: list[int]) -> list[tuple[int, int]]:
    """(source, turn) for each slot of a period in which source i gets `quotas[i]` slots.

    With n slots in all, turn j of a source with quota q is released at floor(j n / q) and due by
    ceil((j + 1) n / q).  Each slot goes to the released turn that is due first.  All turns then
    meet their deadlines, so no source is ever a whole turn ahead of or behind its weight.
    """
    n = sum(quotas)
    coming = [(0, source, 0) for source, quota in enumerate(quotas) if quota]
    heapq.heapify(coming)
    ready: list[tuple[int, int, int]] = []
    slots = []
    for slot in range(n):
        while coming and coming[0][0] <= slot:
            _, source, turn = heapq.heappop(coming)
            heapq.heappush(ready, (-(-(turn + 1) * n // quotas[source]), source, turn))
        _, source, turn = heapq.heappop(ready)
        slots.append((source, turn))
        if turn + 1 < quotas[source]:
            heapq.heappush(coming, ((turn + 1) * n // quotas[source], source, turn + 1))
    return slots


def tempered_shares(sizes: list[int], power: float = 0.7, period: int = 100) -> list[int]:
    """Whole shares of about `period` slots, in proportion to size to the `power`.

    A power under 1 lifts small sources.  Each source gets one share at least.
    """
    weights = [max(1, size) ** power for size in sizes]
    return [max(1, round(period * w / sum(weights))) for w in weights]


def schedule(shares: list[int], n_blocks: list[int]) -> tuple[list[int], list[dict]]:
    """The first periods of the schedule's phases, and the slots of one period of each.

    A source takes its shares in every period until it has fewer blocks left; it takes those in its
    last period.  Quotas are equal in all periods of a phase, so one of them describes the phase,
    however long it is.
    """
    ends = {e for s, n in zip(shares, n_blocks, strict=True) for e in (n // s, -(-n // s))}
    firsts = sorted({0, *ends} - {max(ends, default=0)}) if any(n_blocks) else []
    rows = []
    for phase, first in enumerate(firsts):
        quotas = [max(0, min(s, n - first * s)) for s, n in zip(shares, n_blocks, strict=True)]
        start = sum(min(n, first * s) for s, n in zip(shares, n_blocks, strict=True))
        for slot, (source, turn) in enumerate(deal_period(quotas)):
            rows.append(
                {"phase": phase, "no": source, "turn": turn, "at": start + slot, "first": first, "slots": sum(quotas)}
            )
    return firsts, rows


def mix_sources(docs: DataFrame, shares: dict[str | None, int] | None = None, block_chars: int = 16_384) -> DataFrame:
    """The documents with block and slot; sorted by slot they are the mixture.

    A source's documents are lined up by a hash and cut into blocks of `block_chars` characters.  A
    document belongs to the block that holds its middle.  If it is longer than a block, it fills the
    source's slots around its own, which stay empty.  Time runs in periods, in which each source has as many slots as
    `shares` gives it (by default `tempered_shares` of the sources' sizes).  `deal_period` orders
    the slots.  A source that is used up leaves its slots to the others.  Every document appears
    once.  At any time a source's slots are less than one block away from its weight among the
    sources that remain, and its characters differ from its slots by half a document at most.

    Only the sources' sizes and the schedule of a few periods pass through the driver.  They are
    bounded by the number of sources (at most `MAX_SOURCES`) and of shares.  Characters
    are summed for buckets of the hash and then inside each bucket.  A source has about as many
    buckets as a bucket has documents, so a large source is spread over many tasks.

    Null is a source like any other and sources that `shares` lacks get 1.  A null text has no
    characters.  Repeated rows follow one another.  An empty table gives an empty result.
    Columns named block or slot are replaced.
    """
    spark = docs.sparkSession
    docs = without(docs, "block", "slot")
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    sizes = docs.groupBy("source").agg(F.sum(length).alias("chars"), F.count("*").alias("docs")).limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    sizes.sort(key=lambda r: (r["source"] is not None, r["source"] or ""))
    n_blocks = [-(-max(1, r["chars"]) // block_chars) for r in sizes]
    if shares is None:
        parts = tempered_shares([r["chars"] for r in sizes])
    else:
        parts = [max(1, shares.get(r["source"], 1)) for r in sizes]
    firsts, slots = schedule(parts, n_blocks)

    def table(rows: list[dict], schema: str) -> DataFrame:
        packed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
        return spark.range(1).select(F.inline(packed))

    sources = table(
        [
            {
                "_source": r["source"],
                "_no": no,
                "_share": parts[no],
                "_blocks": n_blocks[no],
                "_buckets": math.isqrt(r["docs"]) + 1,
            }
            for no, r in enumerate(sizes)
        ],
        "_source:string,_no:int,_share:int,_blocks:long,_buckets:long",
    )
    slots = table(slots, "phase:int,no:int,turn:int,at:long,first:long,slots:long")
    slots = slots.select(*[F.col(c).alias(f"_{c}") for c in slots.columns])
    # From 0 to under 1 by the hash's upper 32 bits, then to a bucket of the source.
    part = F.shiftrightunsigned("_key", 32) / F.lit(2.0**32)
    lined_up = (
        docs.join(F.broadcast(sources), docs["source"].eqNullSafe(sources["_source"]))
        .withColumn("_chars", length)
        .withColumn("_key", F.xxhash64("doc_id", "text"))
        .withColumn("_bucket", F.floor(part * F.col("_buckets")))
    )
    sums = lined_up.groupBy("_no", "_bucket").agg(F.sum("_chars").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_no").orderBy("_bucket")) - F.col("_sum")
    sums = sums.select("_no", "_bucket", before.alias("_before"))
    inside = Window.partitionBy("_no", "_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.sum("_chars").over(inside) - F.col("_chars") / 2
    # An empty text may lie at the source's very end.
    block = F.least(F.floor(middle / block_chars), F.col("_blocks") - 1)
    started = F.array(*[F.lit(f).cast("long") for f in firsts])
    phase = F.size(F.filter(started, lambda first: first <= F.col("_period"))) - 1
    placed = (
        lined_up.join(sums, ["_no", "_bucket"])
        .withColumn("block", block)
        .withColumn("_period", F.floor(F.col("block") / F.col("_share")))
        .withColumn("_phase", phase)
        .withColumn("_turn", (F.col("block") % F.col("_share")).cast("int"))
    )
    slot = F.col("_at") + (F.col("_period") - F.col("_first")) * F.col("_slots")
    return placed.join(F.broadcast(slots), ["_phase", "_no", "_turn"]).select(
        *[F.col(f"`{c}`") for c in docs.columns], "block", slot.alias("slot")
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows of `mix_sources` sorted into the mixture, without its own columns."""
    return mixed.orderBy("slot", F.xxhash64("doc_id")).drop("block", "slot")
