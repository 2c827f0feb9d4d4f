"""Removal of benchmark passages from training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all other non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 32 << 20) -> DataFrame:
    """doc_id, n_words, spans (start and end of each run of hit words) and items (those with occurring windows).

    The windows of `benchmark` (item_id, text) go to all tasks as a hash set.  A larger benchmark is cut into
    blocks of about `block_bytes` of text, each its own scan, so that what is sent stays bounded.  An item
    shorter than the window is one window.  A document word is looked at further only where `window`
    benchmark words stand in a row; the set compares the words themselves, so every hit is exact.  Null and
    empty texts have no words; an empty benchmark hits nothing.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<array<long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found = _scan(found, part.select(F.col("item_id").cast("string"), "text").collect(), window)
    return found.drop("text")


def _scan(found: DataFrame, items: list, window: int) -> DataFrame:
    codes: dict[bytes, int] = {}
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        words = [codes.setdefault(w, len(codes) + 1) for w in split_words(text)]
        n = min(window, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[at : at + n]), set()).add(item)
    lengths = sorted({len(w) for w in windows})
    shared = found.sparkSession.sparkContext.broadcast((codes, windows))

    def scan(text, spans, items):
        codes, windows = shared.value
        words = split_words(text)
        ids = [codes.get(w, 0) for w in words]
        ids.append(0)
        spans, items, start = [list(s) for s in spans], set(items), None
        for at, code in enumerate(ids):
            if code and start is None:
                start = at
            elif not code and start is not None:
                for n in lengths:
                    for a in range(start, at - n + 1):
                        if hit := windows.get(tuple(ids[a : a + n])):
                            spans.append([a, a + n])
                            items |= hit
                start = None
        merged: list[list[int]] = []
        for a, b in sorted(spans):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(b, merged[-1][1])
            else:
                merged.append([a, b])
        return len(words), merged, sorted(items)

    def run(frames):
        for frame in frames:
            rows = [scan(*x) for x in zip(frame["text"], frame["spans"], frame["items"])]
            frame["n_words"], frame["spans"], frame["items"] = ([r[k] for r in rows] for k in range(3))
            yield frame

    return found.mapInPandas(run, found.schema)


def contamination(passages: DataFrame, least_percent: int = 5) -> DataFrame:
    """Adds n_hit, the words within passages, and contaminated: they are `least_percent` of the words or more."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return passages.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """`docs` without the documents that `contamination` marks."""
    bad = contamination(find_passages(docs, benchmark, window)).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
