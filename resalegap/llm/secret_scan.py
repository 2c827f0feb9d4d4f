"""Credentials in texts, found by regular expressions behind a trigram index."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group whose length counts, and the least length.

    literals: alternatives for each part that every match contains, in order and adjacent, from which the
    trigram query is derived; empty for a pattern without fixed text.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0
    literals: tuple[tuple[str, ...], ...] = ()


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2,
         (("password", "passwd", "secret", "token", "apikey", "api_key"),)),
    Rule("access", r"AKIA[A-Z0-9]+", 16, 0, (("akia",),)),
    Rule("hex", r"[0-9a-f]+", 32),
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----", 1, 0, (("private key-----",),)),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40, 0, (("gh",), ("p", "o", "u", "s", "r"), ("_",))),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20, 0, (("xox",), ("a", "b", "p", "r", "s"), ("-",))),
)
BASE = ("assign", "access", "hex")


def trigram_query(rule: Rule) -> list[set[str]]:
    """Alternatives, each a set of trigrams that must all occur; an empty list: every text is a candidate."""
    words = ["".join(parts) for parts in product(*rule.literals)] if rule.literals else []
    query = [{w[i : i + 3] for i in range(len(w) - 2)} for w in words]
    return query if all(query) else []


def matches(rule: Rule, text: str) -> list[tuple[int, int]]:
    """Start and end, in code points, of the leftmost non-overlapping matches that are long enough."""
    if rule.kind == "hex":
        return [m.span() for m in re.finditer(r"[0-9a-f]{%d,}" % rule.least, text)]
    return [m.span() for m in re.finditer(rule.pattern, text, re.ASCII) if len(m[rule.group]) >= rule.least]


def candidates(texts: list[str], queries: list[list[set[str]]]) -> list[set[int]]:
    """For each query the texts that can match: postings of its trigrams, intersected and united."""
    lowered = [t.lower() for t in texts]
    every = set(range(len(texts)))
    postings: dict[str, set[int]] = {}
    for gram in sorted({g for q in queries for grams in q for g in grams}):
        postings[gram] = {i for i, t in enumerate(lowered) if gram in t}
    return [set().union(*(set.intersection(*(postings[g] for g in grams)) for grams in q)) if q else every for q in queries]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and secrets, an array of (kind, start, end) by start, then in the order of `rules`.

    Each task indexes its texts by the trigrams that the rules need and runs a rule's pattern only over texts
    that its trigram query selects; a rule without mandatory trigrams reads every text.  Null and empty texts
    hold none; spans of different kinds may overlap.
    """
    queries = [trigram_query(r) for r in rules]

    def run(frames):
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at : at + 1000]
                texts = [t or "" for t in part["text"]]
                found: list[list] = [[] for _ in texts]
                for order, (rule, chosen) in enumerate(zip(rules, candidates(texts, queries))):
                    for i in chosen:
                        found[i] += [(a, order, b) for a, b in matches(rule, texts[i])]
                secrets = [[(rules[k].kind, a, b) for a, k, b in sorted(f)] for f in found]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "secrets": secrets})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, secrets array<struct<kind:string,start:int,end:int>>"
    )


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by base kind, a digest of the base spans, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
