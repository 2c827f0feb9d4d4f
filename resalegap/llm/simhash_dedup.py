"""Near-duplicate documents by SimHash, compared on vertical bit planes."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.llm.components import connected_components
from resalegap.session import new_run_dir

SEED = 42
LANES = 64
CELL_ROWS = 4096


def simhash(text: str | None, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; no words give zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, k = [0, *ends], min(shingle_words, len(words))
    hashes = [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[k - 1 :])]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at : at + (1 << 16)], "<u8")
        ones += np.unpackbits(block.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of each whole text."""

    def run(frames):
        for frame in frames:
            marks = np.array([simhash(t, shingle_words) for t in frame["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": marks.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def near_lanes(marks: np.ndarray, group_ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (i < j) of one group whose fingerprints differ in `radius` bits or fewer.

    Rows of a group are adjacent.  Fingerprints stand in vertical bit planes of 64 lanes a word.  Each row is
    compared with whole words of lanes at once: carry-save counters hold, per lane, how many bits differ, and
    a word is abandoned as soon as all its lanes exceed the radius.
    """
    n = len(marks)
    padded = np.concatenate([marks, np.zeros(-n % LANES, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, LANES, 64)
    packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    planes = np.ascontiguousarray(packed).view("<u8")[:, :, 0]
    row, found = np.arange(n), []
    width = radius.bit_length()
    step = 0
    while len(row := row[(group_ends[row] - 1) // LANES >= row // LANES + step]):
        live, word = row, row // LANES + step
        counters, over = np.zeros((width, len(live)), np.uint64), np.zeros(len(live), np.uint64)
        for bit in range(64):
            own = np.where(marks[live] >> np.uint64(bit) & np.uint64(1), ~np.uint64(0), np.uint64(0))
            carry = planes[word, bit] ^ own
            for c in counters:
                c ^= carry
                carry = carry & ~c
            over |= carry
            if bit % 8 == 7:
                above = over.copy()
                equal = ~np.uint64(0)
                for k in range(width - 1, -1, -1):
                    if radius >> k & 1:
                        equal = equal & counters[k]
                    else:
                        above |= equal & counters[k]
                keep = above != ~np.uint64(0)
                live, word, counters, over, above = live[keep], word[keep], counters[:, keep], over[keep], above[keep]
        lanes = np.unpackbits((~above).view(np.uint8), bitorder="little").reshape(-1, LANES)
        i, lane = np.nonzero(lanes)
        a, b = live[i], word[i] * LANES + lane
        good = (b > a) & (b < group_ends[a])
        found.append((a[good], b[good]))
        step += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows, the first row that the pairs (a, b) reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def fingerprint_links(marks: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all `marks` (node, fingerprint; distinct) within `radius` bits.

    Of radius + 2 blocks of bits at least two are equal in such a pair, so each fingerprint is filed under every
    two blocks.  A file of many fingerprints is cut into chunks that meet pairwise in cells of bounded size.
    A cell returns a spanning forest, not its pairs.
    """
    blocks = np.linspace(0, 64, radius + 3).astype(int).tolist()
    keys = []
    for k, (x, y) in enumerate(combinations(range(radius + 2), 2)):
        mask = sum(((1 << blocks[i + 1]) - (1 << blocks[i])) for i in (x, y))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(k).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("k")))
    filed = marks.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = filed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / CELL_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("node"), chunks).cast("int")
    cells = filed.join(sizes, "key").select(
        "key", "node", "fingerprint", mine.alias("mine"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other")
    ).select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("cell"), "node", "fingerprint")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        cell, node = frame["cell"].to_numpy(), frame["node"].to_numpy()
        ends = np.searchsorted(cell, cell, side="right")
        root = forest(len(node), *near_lanes(frame["fingerprint"].to_numpy().view(np.uint64), ends, radius))
        linked = root != np.arange(len(node))
        return pd.DataFrame({"a": node[linked], "b": node[root[linked]]})

    def run(frames):
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            whole = int(np.searchsorted(held["cell"].to_numpy(), held["cell"].iloc[-1])) if len(held) else 0
            if whole:
                yield compare(held.iloc[:whole])
                held = held.iloc[whole:].reset_index(drop=True)
        if held is not None and len(held):
            yield compare(held)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links reach.

    Copies share a fingerprint, so they count as one node however many they are.  Null, empty and word-less
    texts have fingerprint zero and are linked like any other.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    marks = spark.read.parquet(path)
    nodes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(fingerprint_links(nodes, radius))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
