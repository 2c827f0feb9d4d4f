"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = 300
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def frequent_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of one to three letters, word edges included, by falling count; ties by code."""
    a = letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    a = np.concatenate([[0], a, [0]])
    pairs, triples = (a[:-1] << 21) | a[1:], (a[:-2] << 42) | (a[1:-1] << 21) | a[2:]
    grams = np.concatenate([a[a > 0], pairs[(a[:-1] > 0) & (a[1:] > 0)] | (1 << 62), triples[a[1:-1] > 0]])
    keys, counts = np.unique(grams, return_counts=True)
    order = np.lexsort((keys, -counts))
    return keys[order], counts[order]


def learn_profiles(labelled: DataFrame, docs_per_language: int = 500) -> dict[str, np.ndarray]:
    """Each language's most frequent n-grams, from about `docs_per_language` labelled documents.

    `labelled` has doc_id, text and lang; rows with a null lang or text are not used.  The sample is drawn by
    a hash of doc_id, so it is the same on every run.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 1e6 * docs_per_language / n)])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")])

    def count(frames):
        for frame in frames:
            for lang, group in frame.groupby("lang"):
                keys, counts = zip(*map(frequent_grams, group["text"]))
                sums = pd.Series(np.concatenate(counts)).groupby(np.concatenate(keys)).sum()
                yield pd.DataFrame({"lang": lang, "gram": sums.index, "n": sums.to_numpy()})

    totals = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = F.sort_array(F.collect_list(F.struct("n", "gram")), asc=False)
    top = totals.groupBy("lang").agg(F.slice(ranked, 1, PROFILE).alias("grams"))
    return {r["lang"]: np.array([g["gram"] for g in r["grams"]], np.int64) for r in top.collect()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (1: the document ranks its n-grams just as the language does).

    The language with the least out-of-place distance over the whole text wins, ties by name.  A text that is
    null or has no letter, or any text when no language was learnt, gives `und` and 0.
    """
    names = sorted(profiles)
    sorted_profiles = [(np.sort(profiles[k]), np.argsort(profiles[k])) for k in names]

    def distance(grams: np.ndarray, keys: np.ndarray, ranks: np.ndarray) -> int:
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        apart = np.minimum(np.abs(ranks[at] - np.arange(len(grams))), PROFILE)
        return int(np.where(keys[at] == grams, apart, PROFILE).sum())

    def predict(text: str | None) -> tuple[str, float]:
        grams = frequent_grams(text)[0][:PROFILE] if text else ()
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        best, name = min((distance(grams, *p), k) for k, p in zip(names, sorted_profiles))
        return name, 1 - best / (PROFILE * len(grams))

    def run(frames):
        for frame in frames:
            found = [predict(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, lang_pred string, score double")
