"""Find personal data in texts by weak supervision, in DataFrame and SQL functions only.

Patterns propose spans.  Several labelers (formats, lists of known terms, words nearby) vote for or
against each span or abstain.  Expectation-maximisation estimates from their agreement how reliable
each labeler is and how likely each span is personal data.  These likelihoods train the final span
classifier, a logistic regression over properties of the span itself.
"""

from __future__ import annotations

from math import exp, log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import stored

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "number")

#: Patterns whose valid matches are personal data for sure.  They find what plain greedy patterns
#: find from left to right.  Look-behinds and possessive repeats only keep long texts from being
#: searched again and again.
CERTAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns whose matches the classifier decides on.
POSSIBLE = {
    "phone": r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,128}+(?![A-Za-z0-9])",
    "number": r"(?<![A-Za-z0-9.,+-])[0-9]{7,19}+(?![A-Za-z0-9.,-])",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Words nearby that speak for a kind, and words that speak against all kinds.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit|payment)\b",
    "phone": r"(?i)\b(?:call|phone|tel|mobile|cell|fax|contact)\b",
    "secret": r"(?i)(?:password|passwd|pwd|token|secret|api.?key|access.?key|credential)s?\W*$",
    "number": r"(?i)\b(?:account|acct|iban|passport|ssn|social security|licen[cs]e no)\b",
}
AGAINST = r"(?i)\b(?:isbn|issn|version|page|chapter|sha-?1|sha-?256|md5|commit|checksum|order no|item)\W*$"
#: Known beginnings: top-level domains are checked at the end of addresses, the others at the start.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$",
    "card": r"^(?:4|5[1-5]|3[47]|6011|65)",
    "phone": r"^\+(?:1|33|34|39|44|49)\b",
    "secret": r"^(?:AKIA|ASIA|ghp|xox|sk)",
}
LABELERS = ("pattern", "gazetteer", "context", "against", "mixture")
PROPERTIES = ("certain", "long", "digits_only", "letters_and_digits", "upper_case", "separated", "after_sign")


def matches(text: Column, pattern: str, number: int) -> Column:
    """For each match its place in the row of matches, its value, its length and the text before it.

    `gap` is the number of code points since the match before.  Every pattern needs an at sign or a
    digit, which most texts lack; looking for that first is cheap.
    """
    needed = F.contains(text, F.lit("@")) if "@" in pattern else F.regexp_like(text, F.lit("[0-9]"))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    pairs = F.zip_with(values, between, lambda v, b: F.struct(v.alias("v"), b.alias("b")))
    found = F.transform(
        pairs,
        lambda pair, place: F.struct(
            F.lit(number).alias("pattern"),
            place.alias("place"),
            F.length(pair["b"]).alias("gap"),
            F.length(pair["v"]).alias("length"),
            pair["v"].alias("value"),
            F.right(pair["b"], F.lit(30)).alias("before"),
        ),
    )
    none = F.array().cast("array<struct<pattern:int,place:int,gap:int,length:int,value:string,before:string>>")
    return F.when(needed & F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a certain pattern is one of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def candidate_spans(found: DataFrame) -> DataFrame:
    """All certain spans, and the possible ones that do not touch them, of (row, matches).

    Positions are running sums over a text's matches, and one pass in the order of positions finds
    overlaps.  So the work grows with the number of matches, also where one text has most of them.
    """
    patterns = [(k, True) for k in CERTAIN] + [(k, False) for k in POSSIBLE]
    kind, valid = F.lit(None).cast("int"), F.lit(True)
    for number, (name, certain) in enumerate(patterns):
        here = F.col("pattern") == number
        kind = F.when(here, KINDS.index(name)).otherwise(kind)
        valid = F.when(here, is_valid(name, F.col("value"))).otherwise(valid) if certain else valid
    so_far = Window.partitionBy("row", "pattern").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        found.select("row", F.inline("matches"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int"))
        .where(valid)
        .select(
            "row", (F.col("end") - F.col("length")).alias("start"), kind.alias("kind"), "end", "value", "before",
            (F.col("pattern") < len(CERTAIN)).alias("certain"),
        )
    )
    # A possible span comes after all certain ones that start before its end.
    reached = F.when(F.col("certain"), F.col("start")).otherwise(F.col("end") - 1)
    earlier = Window.partitionBy("row").orderBy(reached, F.desc("certain")).rowsBetween(Window.unboundedPreceding, 0)
    covered = F.max(F.when(F.col("certain"), F.col("end"))).over(earlier)
    free = F.col("certain") | F.col("covered").isNull() | (F.col("covered") <= F.col("start"))
    return spans.withColumn("covered", covered).where(free).drop("covered")


def _by_kind(patterns: dict[str, str], text: Column) -> Column:
    chosen = F.lit(False)
    for kind, pattern in patterns.items():
        chosen = F.when(F.col("kind") == KINDS.index(kind), F.regexp_like(text, F.lit(pattern))).otherwise(chosen)
    return chosen


def votes(spans: DataFrame) -> DataFrame:
    """The spans with a vote of each labeler (1, -1 or 0 to abstain) and their own properties."""
    value, before = F.col("value"), F.col("before")
    digits, letters = F.regexp_like(value, F.lit("[0-9]")), F.regexp_like(value, F.lit("[A-Za-z]"))
    number, secret = F.col("kind") == KINDS.index("number"), F.col("kind") == KINDS.index("secret")
    repeated = F.regexp_like(value, F.lit(r"^(.)\1+$"))
    labelers = {
        "pattern": F.when(F.col("certain"), 1).when(number, -1).otherwise(0),
        "gazetteer": F.when(_by_kind(GAZETTEER, value), 1).otherwise(0),
        "context": F.when(_by_kind(CONTEXT, before), 1).when(secret | number, -1).otherwise(0),
        "against": F.when(F.regexp_like(before, F.lit(AGAINST)), -1).otherwise(0),
        "mixture": F.when(repeated, -1).when(secret & digits & letters, 1).otherwise(0),
    }
    properties = {
        "certain": F.col("certain"),
        "long": F.length(value) >= 20,
        "digits_only": ~letters,
        "letters_and_digits": digits & letters,
        "upper_case": letters & (value == F.upper(value)),
        "separated": F.regexp_like(value, F.lit(r"[ ().-]")),
        "after_sign": F.regexp_like(before, F.lit(r"[=:]\s*[\"']?$")),
    }
    return spans.select(
        "*",
        *[vote.alias(f"by_{name}") for name, vote in labelers.items()],
        *[F.when(holds, 1.0).otherwise(0.0).alias(f"is_{name}") for name, holds in properties.items()],
    )


class Reliability(NamedTuple):
    """Estimated share of personal data, and for each labeler its chances of voting 1 and -1 on
    personal data and on other spans."""

    share: float
    chances: list[dict[tuple[bool, int], float]]


def estimate_reliability(patterns: list[Row], rounds: int = 50) -> tuple[Reliability, list[float]]:
    """Expectation-maximisation over vote patterns with their counts.

    A labeler's votes are taken to be independent given the truth.  There are at most 3 patterns to
    the power of the number of labelers, whatever the number of spans.  It starts from the
    majority of the votes.  Returns the reliabilities and each pattern's likelihood.
    """
    cast = [[row[f"by_{name}"] for name in LABELERS] for row in patterns]
    counts = [row["n"] for row in patterns]
    likely = [1 / (1 + exp(-2 * sum(v) + 0.5)) for v in cast]
    found = Reliability(0.5, [])
    for _ in range(rounds):
        mass = {True: sum(n * p for n, p in zip(counts, likely, strict=True)) + 1}
        mass[False] = sum(counts) + 2 - mass[True]
        chances = []
        for i in range(len(LABELERS)):
            seen = {(truth, vote): 1 / 3 for truth in (True, False) for vote in (-1, 0, 1)}
            for v, n, p in zip(cast, counts, likely, strict=True):
                seen[True, v[i]] += n * p
                seen[False, v[i]] += n * (1 - p)
            chances.append({key: n / mass[key[0]] for key, n in seen.items()})
        found = Reliability(mass[True] / (mass[True] + mass[False]), chances)
        odds = log(found.share / (1 - found.share))
        likely = [
            1 / (1 + exp(-max(-30.0, min(30.0, odds + sum(log(c[True, x] / c[False, x]) for c, x in zip(chances, v, strict=True))))))
            for v in cast
        ]
    return found, likely


def train_classifier(voted: DataFrame) -> Column:
    """The probability of a span, from the classifier trained on the labelers' aggregated votes.

    Votes and properties are counted first, so training reads a small table.
    """
    by, properties = [f"by_{n}" for n in LABELERS], [f"is_{n}" for n in PROPERTIES]
    counted = stored(voted.groupBy(*by, *properties).agg(F.count("*").alias("n")), "span-votes")
    patterns = counted.groupBy(*by).agg(F.sum("n").alias("n")).orderBy(*by).collect()
    if not patterns:
        return F.lit(0.0)
    _, likely = estimate_reliability(patterns)
    truth = F.lit(0.0)
    for row, p in zip(patterns, likely, strict=True):
        same = F.lit(True)
        for name in by:
            same = same & (F.col(name) == row[name])
        truth = F.when(same, p).otherwise(truth)
    weighed = counted.withColumn("truth", truth)
    examples = weighed.select(*properties, F.lit(1.0).alias("label"), (F.col("truth") * F.col("n")).alias("weight")).union(
        weighed.select(*properties, F.lit(0.0), (1 - F.col("truth")) * F.col("n"))
    )
    rows = VectorAssembler(inputCols=properties, outputCol="features").transform(examples)
    model = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False).fit(rows)
    score = F.lit(float(model.intercept))
    for name, weight in zip(properties, model.coefficients.toArray().tolist(), strict=True):
        score = score + F.col(name) * weight
    return 1 / (1 + F.exp(-score))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id and spans, an array of (start, kind, end, value, certain) sorted by start and kind.

    `kind` is an index into `KINDS`.  Certain spans are always kept; a possible one is kept when the
    classifier gives it `threshold` or more.  Positions are code points, ends exclusive.

    A null text counts as empty and has no spans.  Repeated rows and rows without `doc_id` get a
    result each.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    located = [matches(text, p, n) for n, p in enumerate([*CERTAIN.values(), *POSSIBLE.values()])]
    row = F.monotonically_increasing_id().alias("row")
    found = stored(docs.select(row, F.col("doc_id").cast("long"), F.concat(*located).alias("matches")), "matches")
    voted = votes(stored(candidate_spans(found), "span-candidates"))
    accepted = voted.where(F.col("certain") | (train_classifier(voted) >= threshold))
    spans = accepted.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "value", "certain"))).alias("spans")
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,certain:boolean>>")
    return found.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans")
    )


def span_list(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
