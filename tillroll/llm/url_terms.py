"""Judge web addresses by site rules and a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.shared import send_package, widened, without

#: One of these terms is enough to block an address.
STRICT_TERMS = ("casino", "porn", "xxx", "sportsbook", "escort", "malware", "phishing", "warez")
#: Terms that also occur on harmless pages; several different ones block an address.
SOFT_TERMS = (
    "ads", "adult", "bet", "betting", "bonus", "cheap", "click", "crack", "deal", "farm", "free",
    "jackpot", "loan", "lottery", "pills", "poker", "popup", "promo", "slots", "spam", "track", "win",
)


class SiteRule(NamedTuple):
    """A verdict for a host, its subdomains and the paths that start with `path`."""

    verdict: str
    host: str
    path: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z only) and path; both empty without `://`."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    end = min(ends, default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    ends = [i for i in (rest.find(c, end) for c in "?#") if i >= 0]
    return host, rest[end : min(ends, default=len(rest))]


def _rules_by_host(rules: list[SiteRule]) -> dict[str, list[SiteRule]]:
    """Rules of each host, longest path first."""
    by_host: dict[str, list[SiteRule]] = {}
    for rule in sorted(rules, key=lambda r: -len(r.path)):
        by_host.setdefault(rule.host, []).append(rule)
    return by_host


def fitting_rule(host: str, path: str, by_host: dict[str, list[SiteRule]]) -> SiteRule | None:
    """The rule with the longest host, then the longest path, that fits."""
    name = host
    while name:
        for rule in by_host.get(name, []):
            if path.startswith(rule.path):
                return rule
        name = name.partition(".")[2]
    return None


def term_hits(text: str, automaton) -> tuple[int, int]:
    """Numbers of different strict and soft terms in a lower-case text.

    A term counts where no letter touches it, so `win` is not found in `window`.
    """
    hits: dict[str, set[str]] = {"strict": set(), "soft": set()}
    for last, (term, kind) in automaton.iter(text):
        first = last - len(term) + 1
        before, after = text[first - 1 : first] if first else "", text[last + 1 : last + 2]
        if not before.isalpha() and not after.isalpha():
            hits[kind].add(term)
    return len(hits["strict"]), len(hits["soft"])


def judge_urls(
    pages: DataFrame,
    rules: list[SiteRule],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """The pages' columns with host, path, rule, verdict, n_strict and n_soft.

    The longest site rule that fits decides.  Elsewhere an address is blocked when it holds one
    strict term or `soft_limit` different soft terms.  One Aho-Corasick automaton, built
    in each task, finds all terms in one pass over an address.  A null address and one without
    `://` have an empty host and path; its own text is still searched for terms.  Columns of the
    same names are replaced.
    """
    send_package(pages.sparkSession)
    added = ["host", "path", "rule", "verdict", "n_strict", "n_soft"]
    kept = without(pages, *added)
    by_host = _rules_by_host(rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for kind, terms in (("soft", soft), ("strict", strict)):
            for term in terms:
                automaton.add_word(term, (term, kind))
        automaton.make_automaton()
        for batch in batches:
            rows = []
            for url in batch.column(0).to_pylist():
                host, path = split_url(url)
                rule = fitting_rule(host, path, by_host)
                n_strict, n_soft = term_hits((url or "").lower(), automaton)
                blocked = n_strict > 0 or n_soft >= soft_limit
                verdict = rule.verdict if rule else "block" if blocked else "allow"
                rows.append((host, path, rule and rule.host + rule.path, verdict, n_strict, n_soft))
            columns = list(zip(*rows, strict=True)) or [()] * len(added)
            kinds = [pa.string()] * 4 + [pa.int64()] * 2
            judged = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *judged], names)

    names = [*kept.columns, *added]
    schema = widened(kept, **{n: "long" if n.startswith("n_") else "string" for n in added})
    return pages.select(pages["url"].alias("_url"), *[pages[f"`{c}`"] for c in kept.columns]).mapInArrow(judge, schema)
