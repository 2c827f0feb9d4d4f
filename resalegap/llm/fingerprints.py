"""Document fingerprints of improbable features, compared without the texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resalegap.llm.encoding import slices

WINDOW = 64
LEVELS = 1001
WEAK_LEVELS = 100
LEAST_WINS = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5
SCALE = 1 << 20
SLICE_BYTES = 1 << 17  # the arrays of a slice fit into the processor's cache


def _laid_out(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, the place of each byte, and each text's first place; WINDOW free places follow every text."""
    binary = texts.cast(pa.large_string()).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    places = np.arange(len(data)) + np.repeat(np.arange(len(binary)) * WINDOW, lengths)
    return data, places, offsets[:-1] - offsets[0] + np.arange(len(binary)) * WINDOW


def entropy_levels(data: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """For each place the entropy of the WINDOW bytes that start there, from 0 to 1000; -1 where no whole window starts.

    The entropy follows from the sum of c * log2(c) over the counts c of a window's bytes.  Moving the window by a byte
    changes two counts, which are how often the byte stands in the places just before or after it.
    """
    counts = np.arange(WINDOW + 2)
    steps = np.diff(np.rint(SCALE * counts * np.log2(np.maximum(counts, 1))).astype(np.int64))
    order = np.argsort(data, kind="stable")
    keys = places[order] + data[order].astype(np.int64) * (size + WINDOW)
    low = np.searchsorted(keys, keys - (WINDOW - 1))
    at = np.arange(len(keys))
    after = np.cumsum(np.bincount(low, minlength=len(keys)))[: len(keys)] - at - 1
    change = np.zeros(size + WINDOW, np.int64)
    change[places[order]] = steps[at - low]
    change[places[order] + WINDOW] -= steps[after]
    whole = np.zeros(size + WINDOW, np.int64)
    whole[places] += 1
    whole[places + WINDOW] -= 1
    sums, whole = np.cumsum(change)[WINDOW - 1 :], np.cumsum(whole)[WINDOW - 1 :]
    levels = 1000 - sums * 1000 // (SCALE * WINDOW * int(np.log2(WINDOW)))
    return np.where(whole == WINDOW, levels, -1)[:size]


def rarity_ranks(docs: DataFrame, column: str = "text") -> np.ndarray:
    """The entropy levels' ranks, rarest first, by how many windows of all texts have each level."""

    def count(batches):
        sums = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for part in slices(batch, column, SLICE_BYTES):
                data, places, starts = _laid_out(part[column])
                sums += np.bincount(entropy_levels(data, places, len(data) + len(starts) * WINDOW) + 1, minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(sums[1:])], names=["level", "n"])

    found = docs.select(column).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for row in found:
        counts[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return ranks


def rare_features(data: np.ndarray, places: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Places where the selected windows start: those that are the rarest, first ones first, among most of their neighbours.

    Near-constant windows are never taken.
    """
    size = len(data) + len(starts) * WINDOW
    levels = entropy_levels(data, places, size)
    none = np.iinfo(np.int64).max
    least = np.full(size + 2 * WINDOW, none)
    least[WINDOW : size + WINDOW] = np.where(levels >= WEAK_LEVELS, ranks[levels] << 40 | np.arange(size), none)
    step = 1
    while step < WINDOW:
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    wins = np.bincount(least[least != none] & ((1 << 40) - 1), minlength=size)
    return np.flatnonzero(wins >= LEAST_WINS)


def digests(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """Each text's fingerprint: a chain of Bloom filters, each holding up to 160 selected windows in text order.

    A text without a selected window is one feature; an empty text has no filter.
    """
    data, places, starts = _laid_out(texts)
    chosen = rare_features(data, places, starts, ranks)
    raw = data.tobytes()
    of = np.searchsorted(starts, chosen, side="right") - 1
    bounds = np.searchsorted(of, np.arange(len(starts) + 1))
    begin = starts - np.arange(len(starts)) * WINDOW
    ends = np.append(begin[1:], len(data))
    out = []
    for k in range(len(starts)):
        first = (chosen[bounds[k] : bounds[k + 1]] - k * WINDOW).tolist()
        features = dict.fromkeys(xxhash.xxh64_intdigest(raw[a : a + WINDOW]) for a in first)
        if not features and ends[k] > begin[k]:
            features = {xxhash.xxh64_intdigest(raw[begin[k] : ends[k]]): None}
        hashes = np.fromiter(features, np.uint64, len(features))
        filters = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
        for i in range(FEATURE_BITS):
            filters[np.arange(len(hashes)) // FILTER_FEATURES, (hashes >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
        out.append(np.packbits(filters).tobytes())
    return out


def add_fingerprints(rows: DataFrame, ranks: np.ndarray, names: dict[str, str] | None = None) -> DataFrame:
    """`rows` with fingerprints as binary columns; `names` maps text columns to them, by default text to fingerprint.

    ranks: from `rarity_ranks`; only fingerprints made with the same ranks compare.  Equal texts have equal fingerprints;
    null counts as empty.  Columns with the names of the added ones are replaced.
    """
    names = names or {"text": "fingerprint"}
    rows = rows.drop(*names.values())

    def run(batches):
        for batch in batches:
            for part in slices(batch, next(iter(names)), SLICE_BYTES):
                made = [pa.array(digests(part[column], ranks), pa.binary()) for column in names]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *names.values()])

    return rows.mapInArrow(run, T.StructType([*rows.schema, *[T.StructField(name, T.BinaryType()) for name in names.values()]]))


def overlap(a: bytes, b: bytes) -> float:
    """0 (no more bits in common than by chance) to 1: the mean, over the shorter chain's filters, of the best match in the other.

    By chance means the expected number and two standard deviations, as the best of many filters is taken.
    """
    if not a or not b:
        return float(a == b)
    short, long = sorted((np.frombuffer(x, "<u8").reshape(-1, FILTER_BITS // 64) for x in (a, b)), key=len)
    n_long = np.bitwise_count(long).sum(axis=1, dtype=np.int64)
    scores = []
    for one in short:
        n = int(np.bitwise_count(one).sum(dtype=np.int64))
        expected, most = n * n_long / FILTER_BITS, np.minimum(n, n_long)
        chance = np.minimum(expected + 2 * np.sqrt(expected), most - 1)
        common = np.bitwise_count(long & one).sum(axis=1, dtype=np.int64)
        scores.append(np.max((common - chance) / (most - chance)))
    return float(np.clip(np.mean(scores), 0, 1))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The normalised bit overlap of two fingerprints; null counts as an empty text's."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([overlap(x or b"", y or b"") for x, y in zip(a, b)], dtype="float64")

    return compare(a, b)
