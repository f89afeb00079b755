"""Pack documents into training sequences of several lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.llm.shared import send_package
from tillroll.llm.token_bytes import token_bytes

#: Context sizes, longest first.  Powers of two, so a full shorter sequence needs no padding.
TIERS = (2048, 1024, 512, 256)

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, tier long, step_group long"
)

Piece = tuple[int, int, int]  # document, first id, number of ids
Part = tuple[int | None, bytes, int, int]  # doc_id, all ids of the document, first id and end of the part


def fill_sequences(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[Piece]]]:
    """Sequences as (tier, pieces) that hold every id of documents with these lengths once.

    A document fills sequences of the longest tier by itself.  What is left goes to the shortest
    tier that holds it.  Each tier is then packed, longest first: a gap takes whole pieces of
    shorter tiers as long as one fits, then the start of a piece.  So all sequences are full but
    the last one.
    """
    longest, packed = tiers[0], []
    waiting: dict[int, list[Piece]] = {t: [] for t in tiers}

    def route(doc: int, start: int, length: int) -> None:
        if length:
            waiting[min(t for t in tiers if t >= length)].append((doc, start, length))

    for doc, length in enumerate(lengths):
        whole = length - length % longest
        packed += [(longest, [(doc, start, longest)]) for start in range(0, whole, longest)]
        route(doc, whole, length - whole)
    for tier in tiers:
        while waiting[tier]:
            pieces, gap = [], tier
            while gap:
                fits = [t for t in tiers if t <= gap and waiting[t]]
                source = tier if not pieces else fits[0] if fits else None
                if source is None:
                    source = next((t for t in reversed(tiers) if waiting[t]), None)
                if source is None:
                    break
                doc, start, length = waiting[source].pop()
                taken = min(length, gap)
                pieces.append((doc, start, taken))
                gap -= taken
                route(doc, start + taken, length - taken)
            packed.append((tier, pieces))
    return packed


def step_groups(tiers: list[int], step_tokens: int) -> list[int]:
    """A training step for each sequence.  A step holds one tier only, at most `step_tokens`
    ids, and as many sequences as the tier's other steps, give or take one."""
    count = {t: tiers.count(t) for t in set(tiers)}
    steps = {t: -(-n * t // step_tokens) for t, n in count.items()}
    first, total = {}, 0
    for tier in sorted(steps, reverse=True):
        first[tier], total = total, total + steps[tier]
    seen = dict.fromkeys(count, 0)
    groups = []
    for tier in tiers:
        groups.append(first[tier] + seen[tier] * steps[tier] // count[tier])
        seen[tier] += 1
    return groups


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    window_ids: int = 4_000_000,
    step_tokens: int = 32_768,
) -> DataFrame:
    """Pieces of documents with their place in sequences of at most `tiers[0]` ids.

    Each task packs its own documents in windows of about `window_ids` ids, so nothing is
    shuffled and memory is bounded by the window and the longest text.  What a window leaves in a
    partly filled sequence goes to the next one, so a task has one such sequence at most.
    `sequence_id` and `step_group` are unique over all tasks.  Windows follow the order of the
    rows, and so do the sequences of a window by their first document.

    A null or empty text is a document of the end id alone.  Repeated rows are documents of their
    own, a null `doc_id` stays null, and columns other than `doc_id` and `text` are not read.
    """
    send_package(docs.sparkSession)

    names = [field.split()[0] for field in PIECES.split(", ")]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]

    def packed(window: list[Part], base: int, last: bool) -> tuple[pa.RecordBatch, int, list[Part]]:
        """The window's pieces, the number of sequences and the parts left for the next window."""
        sequences = fill_sequences([end - start for _, _, start, end in window], tiers)
        left = []
        if not last and sequences[-1][0] > sum(length for _, _, length in sequences[-1][1]):
            for doc, start, length in sorted(sequences.pop()[1]):
                doc_id, ids, first, _ = window[doc]
                left.append((doc_id, ids, first + start, first + start + length))
        sequences.sort(key=lambda sequence: min(sequence[1]))
        groups = step_groups([tier for tier, _ in sequences], step_tokens)
        rows = []
        for number, ((tier, pieces), group) in enumerate(zip(sequences, groups, strict=True)):
            offset = 0
            for doc, start, length in pieces:
                doc_id, ids, first, _ = window[doc]
                start += first
                part = ids[4 * start : 4 * (start + length)]
                rows.append(
                    (doc_id, start, length, part, len(ids) // 4, base + number, offset, tier, base + group)
                )
                offset += length
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names), len(sequences), left

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = token_bytes(tokenizer), end_id.to_bytes(4, "little")
        base = TaskContext.get().partitionId() << 36
        window, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.of(text.as_py()) + end
                window.append((doc_id, ids, 0, len(ids) // 4))
                held += len(ids) // 4
                if held >= window_ids:
                    out, used, window = packed(window, base, last=False)
                    yield out
                    held, base = 0, base + used
        if window:
            yield packed(window, base, last=True)[0]

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
