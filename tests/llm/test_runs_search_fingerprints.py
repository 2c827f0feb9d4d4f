"""Word runs, reversed search and document fingerprints against plain versions.  All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from resalegap.llm import fingerprints, periodic_runs, reversed_search

ODD = [None, "", " \n\t ", "...", "Ünïcode wörds é \x1f 漢字 don't STOP!!", "a" * 5000, "x y " * 4000]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id int, text string, runs string, rank int").repartition(3)


def plain_runs(words):
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            run = words[start:end]
            if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.add((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_search_over_all_periods(spark):
    rng, texts = random.Random(4), list(ODD[:6])
    for _ in range(400):
        words = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(60))]
        period = [rng.choice("abcd") for _ in range(rng.randrange(1, 9))]
        words += [period[i % len(period)] for i in range(rng.randrange(50))]
        texts.append(" ".join(words + rng.choices("abcd", k=rng.randrange(5))))
    found = {r.doc_id: r for r in periodic_runs.find_runs(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        r = found[i]
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_digest_names_the_run_with_most_periods(spark):
    texts = ["a b " * 4, "x " * 7 + "a b " * 7 + "y " * 7, "no run here", None, "x y " * 4000]
    digests = {r.doc_id: tuple(r)[1:6] for r in periodic_runs.run_digest(periodic_runs.find_runs(table(spark, texts))).collect()}
    assert digests == {0: (1, 0, 8, 2, 4000), 1: (3, 0, 7, 1, 7000), 2: (0, None, None, None, None), 3: (0, None, None, None, None),
                       4: (1, 0, 8000, 2, 4_000_000)}
    assert periodic_runs.find_runs(table(spark, ODD).limit(0)).count() == 0


def test_search_matches_scoring_every_document(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(150)]
    texts += texts[-20:]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 9)))) for i in range(12)] + [(50, None), (51, "absent"), (52, "W1, w1 x")]
    terms = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(bool(d) for d in docs), sum(sum(d.values()) for d in docs)
    holding, expected = Counter(w for d in docs for w in d), []
    for item, text in items:
        scores = []
        for i, d in enumerate(docs):
            damp = 10 + 90 * sum(d.values()) * n_docs // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * d[w] // (1000 * d[w] + 8 * damp))
                                for w in set(terms(text))), i))
        expected += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:10]) if s]
    rows = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 100):
        found = reversed_search.rank_documents(table(spark, texts), rows, block_bytes=block_bytes)
        assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert reversed_search.rank_documents(table(spark, texts).limit(0), rows).count() == 0
    assert reversed_search.rank_documents(table(spark, texts), rows.limit(0)).count() == 0


def test_entropy_of_every_window():
    rng = random.Random(1)
    texts = [*ODD, "abc", "a" * 200, "".join(rng.choices("abcdefgh é", k=300)), "xyz" * 40, "".join(rng.choices("ab", k=64))]
    data, places, starts = fingerprints._laid_out(pa.array(texts))
    levels = fingerprints.entropy_levels(data, places, len(data) + 64 * len(texts))
    for start, text in zip(starts, texts):
        raw = (text or "").encode()
        for i in range(0, len(raw) + 64, 7):
            window = raw[i : i + 64]
            entropy = -sum(c / 64 * math.log2(c / 64) for c in Counter(window).values())
            assert levels[start + i] == -1 if len(window) < 64 else abs(levels[start + i] - 1000 * entropy / 6) <= 1.01


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9)))
    say = lambda n: " ".join(word() for _ in range(n))
    texts = [say(n) for n in (60, 300, 3000, 20_000)]
    edited = [t[: len(t) * 3 // 4] + say(20) + t[len(t) * 3 // 4 :] for t in texts]
    rows = table(spark, [*ODD, *texts, *edited, *texts])
    marked = fingerprints.add_fingerprints(rows, fingerprints.rarity_ranks(rows))
    assert marked.columns == [*rows.columns, "fingerprint"]
    found = {r.doc_id: bytes(r.fingerprint) for r in marked.collect()}
    first, n = len(ODD), len(texts)
    assert [found[i] for i in range(first, first + n)] == [found[i] for i in range(first + 2 * n, first + 3 * n)]
    assert found[0] == found[1] == b"" and len(found[first + 3]) > len(found[first + 2]) > 256
    for i in range(first, first + n):
        assert fingerprints.overlap(found[i], found[i]) == 1 and fingerprints.overlap(found[i], found[i + n]) > 0.5
        assert all(fingerprints.overlap(found[i], found[j]) < 0.2 for j in range(first, first + n) if j != i)
    pairs = marked.select("fingerprint", F.lit(None).cast("binary").alias("none")).select(fingerprints.likeness("fingerprint", "none").alias("x"))
    assert sorted(r.x for r in pairs.collect())[-3:] == [0, 1, 1]
    assert fingerprints.add_fingerprints(rows.limit(0), fingerprints.rarity_ranks(rows.limit(0))).count() == 0
