"""Find all documents whose word shingles overlap, by partitions of the shingle universe.

If two sets differ in few shingles and all shingles are cut into more segments than that, the sets
agree in at least one whole segment.  So sets meet at a hash of a segment's members, and each meeting
is verified on the sets.  A segment may also tolerate one difference: then it is posted with each
member left out in turn, and counts for two segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shared import rows_with, send_package, stored

#: Sets are compared within bands of sizes; a band's largest size is this many times its smallest.
BAND_RATIO = 1.5
#: What it costs when two unrelated sets meet, in keys.
MEETING = 20
#: Whether sets a and b may be linked, by their sizes n and parity bits p.  The longer bits are folded to
#: the length of the others; if they are over twice as long, the bits tell nothing.
MAY_LINK = """
    least(a.n, b.n) * 100 >= greatest(a.n, b.n) * {percent}
    and coalesce(aggregate(
        zip_with(
            if(size(a.p) > size(b.p), {folded_a}, a.p),
            if(size(b.p) > size(a.p), {folded_b}, b.p),
            (u, v) -> bit_count(u ^ v)
        ), 0, (total, bits) -> total + bits
    ) * (100 + {percent}) <= (a.n + b.n) * (100 - {percent}), true)
"""
FOLDED = "zip_with(slice({0}, 1, size({0}) div 2), slice({0}, size({0}) div 2 + 1, size({0}) div 2), (u, v) -> u ^ v)"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `width` words, A-Z in lower case.

    Fewer words make one shingle, no words none.
    """
    import xxhash

    words = (text or b"").lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    last = len(words) - width + 1
    runs = hashes[:last]
    for i in range(1, width):
        runs = _mixed(runs) + hashes[i : i + last]
    return np.unique(_mixed(runs))


def parities(shingles: np.ndarray) -> np.ndarray:
    """A bit for each bucket of shingles: whether it holds an odd number.  There are one to two
    bits a shingle, and at least 1024.

    Two sets differ in at least as many shingles as their parities differ in bits, so the bits
    rule out most sets that are similar but not enough, without comparing the sets.
    """
    n_bits = max(1024, 1 << len(shingles).bit_length())
    buckets = np.bincount((shingles & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits)
    return np.packbits(buckets & 1).view(np.int64)


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit name for the set; None for an empty one."""
    if not len(shingles):
        return None
    return int(_mixed(_mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


@lru_cache
def band_edges() -> tuple[int, ...]:
    """Smallest sizes of the bands."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(int(edges[-1] * BAND_RATIO) + 1)
    return tuple(edges)


def band_of(size: int) -> int:
    return int(np.searchsorted(band_edges(), size, "right")) - 1


def allocate(band: int, percent: int, n_sets: int) -> tuple[int, int, int]:
    """Numbers of exact segments, one-deletion segments and spare segments for a band.

    The exact segments count once and the others twice; together they exceed by one the differences
    that two linked sets of the band can have.  Unrelated sets meet mainly at segments that are empty
    in both.  So there are two ways, and the cheaper one by expected keys and meetings is taken:

    - Further exact segments are spare.  Linked sets then agree in more segments than are spare,
      so a set with no more empty segments than that need not post them.
    - Some segments tolerate a deletion, which makes all segments larger and seldom empty.
    """
    low, top = band_edges()[band], band_edges()[band + 1] - 1
    needed = 2 * top * (100 - percent) // (100 + percent) + 1
    if needed == 1:
        return 0, 0, 0  # only equal sets are linked, and they are one set already

    def cost(deletions: int) -> float:
        members = low / (needed - deletions)
        empty = n_sets * np.exp(-2 * members)
        exact = (needed - 2 * deletions) * (1 + MEETING * empty)
        return exact + deletions * (1 + members) * (1 + MEETING * empty * (1 + members))

    spare = needed // 8
    segments = needed + spare
    deletions = min(range(needed // 2 + 1), key=cost)
    if segments * np.exp(-low / segments) < 0.7 * spare and segments < cost(deletions):
        return segments, 0, spare
    return needed - 2 * deletions, deletions, 0


def segment_keys(shingles: np.ndarray, percent: int, plan: dict[int, tuple[int, int, int]]) -> np.ndarray:
    """The keys at which a set meets all sets it may be linked with.

    A set is posted in its own band, and in the next one if it may be linked with sets there.
    """
    band, found = band_of(len(shingles)), []
    mixed = _mixed(shingles ^ np.uint64(0x9E3779B97F4A7C15))
    for scheme in (band, band + 1):
        if scheme > band and 100 * len(shingles) < percent * band_edges()[scheme]:
            break
        if scheme not in plan:
            continue
        exact, deletions, spare = plan[scheme]
        n = exact + deletions
        if not n:
            continue
        # Shingles are sorted, so a segment of the universe is a slice.
        starts = np.arange(n, dtype=np.float64) * (2.0**64 / n)
        bounds = np.append(np.searchsorted(shingles, starts.astype(np.uint64)), len(shingles))
        sums = np.append(np.uint64(0), np.cumsum(mixed, dtype=np.uint64))
        sums = sums[bounds[1:]] - sums[bounds[:-1]]
        names = _mixed(np.arange(n, dtype=np.uint64) + np.uint64((scheme + 1) << 40))
        empty = bounds[1:] == bounds[:-1]
        posted = ~empty if empty.sum() <= spare else slice(None)
        found.append(_mixed(sums + names)[posted])
        if deletions:
            tail = slice(bounds[exact], None)
            segment = np.repeat(np.arange(exact, n), np.diff(bounds[exact:]))
            found.append(_mixed(sums[segment] - mixed[tail] + names[segment]))
    return np.concatenate(found) if found else np.array([], np.uint64)


def _with_sets(docs: DataFrame, width: int, rows_of, schema: str) -> DataFrame:
    """Rows that `rows_of(doc_id, shingles, seen)` makes of each document; `seen` lasts for a task."""
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [pa.list_(pa.int64()) if "array" in field else pa.int64() for field in schema.split(", ")]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            parts: list[list] = [[] for _ in names]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                for part, values in zip(parts, rows_of(doc_id, shingle_set(text.as_py(), width), seen), strict=True):
                    part.append(values)
            arrays = [
                pa.array(np.concatenate(p) if p and isinstance(p[0], np.ndarray) and k == pa.int64() else p, k)
                for p, k in zip(parts, kinds, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return docs.select("doc_id", "text").mapInArrow(make, schema)


def linked_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each document.

    Two documents are linked when their sets of `width`-word shingles have a Jaccard similarity of
    at least `percent` per cent.  `component_id` is the smallest `doc_id` reachable by links.

    Documents with equal sets count as one set throughout.  Each set is first compared with one
    partner at each key, and the links found join most near copies.  Then all sets that meet at a key
    and are still in different components are compared, first by `parities`.  So no link between components is missed,
    and large groups of near copies are not compared pair by pair.  Sets are known by 64-bit hashes.

    Null and empty texts have no shingles and are linked with nothing.  Rows that share a `doc_id`
    are documents of their own with one answer each; rows without `doc_id` are left out.
    """
    send_package(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    measured = stored(
        _with_sets(
            docs,
            width,
            lambda doc_id, s, _: (doc_id, len(s), set_id(s), parities(s)),
            "doc_id long, n_shingles long, set long, p array<long>",
        ),
        "shingle-counts",
    )
    sets = stored(
        measured.where("set is not null")
        .groupBy("set")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("p").alias("p")),
        "shingle-sketches",
    )
    may_link = MAY_LINK.format(percent=percent, folded_a=FOLDED.format("a.p"), folded_b=FOLDED.format("b.p"))
    floor = F.floor(F.log(F.col("n").cast("double")) * 4)
    sizes = sets.groupBy(floor).agg(F.count("*").alias("sets"), F.min("n").alias("low"), F.max("n").alias("top")).collect()
    n_sets: dict[int, int] = {}
    for row in sizes:
        for band in range(band_of(row["low"]), band_of(row["top"]) + 1):
            n_sets[band] = n_sets.get(band, 0) + row["sets"]
    plan = {band: allocate(band, percent, n) for band, n in n_sets.items()}

    def post(doc_id: int, shingles: np.ndarray, seen: set[int]) -> tuple[np.ndarray, np.ndarray]:
        name = set_id(shingles)
        if name is None or name in seen:
            return np.array([], np.int64), np.array([], np.int64)
        if len(seen) < 1_000_000:
            seen.add(name)
        keys = segment_keys(shingles, percent, plan).view(np.int64)
        return keys, np.full(len(keys), name)

    at_key = Window.partitionBy("key").orderBy("set")
    met = _with_sets(docs, width, post, "key long, set long").select(
        "key", "set", F.first("set").over(at_key).alias("first"), F.lag("set").over(at_key).alias("last"), F.lead("set").over(at_key).alias("next")
    )
    shared = stored(met.where("set != first or set != next"), "shared-keys")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar enough, counted on the sets."""
        pairs = stored(pairs, "set-pairs")
        either = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        members = stored(sets.join(either, "set", "left_semi").select("doc_id"), "set-members")
        contents = stored(
            _with_sets(
                rows_with(docs, members, "doc_id"),
                width,
                lambda _, s, __: (set_id(s), s.view(np.int64)),
                "set long, shingles array<long>",
            ),
            "shingle-sets",
        )
        a = contents.select(F.col("set").alias("a"), F.col("shingles").alias("of_a"))
        b = contents.select(F.col("set").alias("b"), F.col("shingles").alias("of_b"))
        both = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - both
        similar = pairs.join(a, "a").join(b, "b").where(100 * both >= percent * union)
        return stored(similar.select("a", "b").distinct(), "set-links")

    one_each = shared.select(F.explode(F.array("first", "last")).alias("a"), F.col("set").alias("b"))
    tested = (
        one_each.where("a != b").distinct().alias("pair")
        .join(sets.alias("a"), F.expr("pair.a = a.set"))
        .join(sets.alias("b"), F.expr(f"pair.b = b.set and {may_link}"))
        .select("pair.a", "pair.b")
    )
    links = verified(tested)
    joined = connected_components(links)

    here = shared.select("key", "set").join(joined, shared["set"] == joined["node"], "left")
    here = here.select("key", "set", F.coalesce("component", "set").alias("component"))
    apart = here.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("top")).where("low != top")
    open_keys = stored(
        here.join(apart.select("key"), "key", "left_semi").join(sets.drop("doc_id"), "set"), "open-keys"
    )
    apart = F.expr(f"a.key = b.key and a.set < b.set and a.component != b.component and {may_link}")
    rest = open_keys.alias("a").join(open_keys.alias("b"), apart)
    more = verified(rest.select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct())
    if not more.isEmpty():
        joined = connected_components(links.union(more))

    named = measured.join(joined, measured["set"] == joined["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set").alias("component")
    )
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
