"""Periodic runs of words: stretches that repeat a few words over and over, as broken generators and templates do."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SuffixAutomaton:
    """The suffix automaton of a sequence, with its suffix links kept as a link-cut tree.

    Each tree node stands for words sequences that end at the same places.  A path of the link-cut tree that was last
    entered together has one colour: the place where its sequences ended last.
    """

    def __init__(self, words: list[int]) -> None:
        self.length, self.link, self.ends = [0, 0], [0, 0], []
        self.next: list[dict[int, int]] = [{}, {}]
        last = 1
        for word in words:
            last = self._append(last, word)
            self.ends.append(last)
        n = len(self.length)
        self.up, self.left, self.right, self.colour = list(self.link), [0] * n, [0] * n, [-1] * n

    def _append(self, last: int, word: int) -> int:
        length, link, next_ = self.length, self.link, self.next
        new = len(length)
        length.append(length[last] + 1)
        link.append(1)
        next_.append({})
        at = last
        while at and word not in next_[at]:
            next_[at][word] = new
            at = link[at]
        if at:
            old = next_[at][word]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[old])
                next_.append(dict(next_[old]))
                while at and next_[at].get(word) == old:
                    next_[at][word] = copy
                    at = link[at]
                link[old] = link[new] = copy
        return new

    def _lift(self, x: int) -> None:
        """Makes x the root of its path's splay tree, which hands it the path's colour."""
        up, left, right = self.up, self.left, self.right
        top = x
        while (p := up[top]) and (left[p] == top or right[p] == top):
            top = p
        colour = self.colour[top]
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self._turn(p)
            elif inner:
                self._turn(x)
            self._turn(x)
        self.colour[x] = colour

    def _turn(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child:
            up[child] = p
        up[p], up[x] = x, g

    def recolour(self, place: int) -> list[tuple[int, int]]:
        """(length, last end) of each segment between the prefix that ends at `place` and the root, longest first.

        Afterwards all sequences that end at `place` have it as their last end.
        """
        below, at, found = 0, self.ends[place], []
        while at:
            self._lift(at)
            found.append((self.length[at], self.colour[at]))
            if rest := self.right[at]:
                self.colour[rest] = self.colour[at]
            self.right[at] = below
            below, at = at, self.up[at]
        self.colour[below] = place
        return found


def runs_of(words: list[int], least_length: int, least_exponent: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs that are long enough.

    If the last q words ended before exactly q words ago, they form a square, which is extended to its run both ways.
    """
    automaton, n, found = SuffixAutomaton(words), len(words), []
    known: dict[int, int] = {}
    for place in range(n):
        segments = automaton.recolour(place)
        for (longest, last), (shorter, _) in zip(segments, [*segments[1:], (0, 0)]):
            period = place - last
            if last < 0 or not shorter < period <= longest or place < known.get(period, 0):
                continue
            start, end = place + 1 - 2 * period, place + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end < n and words[end] == words[end - period]:
                end += 1
            known[period] = end
            if end - start >= max(least_length, least_exponent * period):
                found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Start and end of the stretches in which every three words in a row stand three times or more in the text.

    A run of four periods and six words lies within one of them, so the automaton need not hold the rest.
    """
    if len(words) < 6:
        return []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    triples = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
    order = np.sort(triples)
    often = order[2:][order[2:] == order[:-2]]
    if not len(often):
        return []
    inside = often[np.minimum(np.searchsorted(often, triples), len(often) - 1)] == triples
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return [(int(a), int(b) + 2) for a, b in zip(edges[::2], edges[1::2])]


def find_runs(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; words from 0, by start, then period) and collapsed.

    A run is a stretch of words with smallest period q, `least_exponent` periods and `least_length` words long or longer,
    that cannot be extended.  collapsed is the text without the words that a run repeats, joined by one space.  Null and
    empty texts have no words and an empty collapsed text; other columns are ignored; repeated rows each give a row.  A
    task holds one text at a time, and its automaton takes about a kilobyte for each word of a repetitive stretch.
    """
    if least_length < 6 or least_exponent < 4:
        raise ValueError("runs shorter than six words or four periods are not found")

    def scan(text: str | None) -> tuple:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        runs, keep = [], np.ones(len(words), bool)
        for a, b in repetitive_stretches(words):
            numbers: dict[bytes, int] = {}
            coded = [numbers.setdefault(w, len(numbers)) for w in words[a:b]]
            runs += [(a + start, length, period) for start, length, period in runs_of(coded, least_length, least_exponent)]
        for start, length, period in runs:
            keep[start + period : start + length] = False
        kept = words if not runs else [words[i] for i in np.flatnonzero(keep)]
        return len(words), runs, b" ".join(kept).decode("utf-8", "surrogatepass")

    def run(frames):
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at : at + 1000]
                n_words, runs, collapsed = zip(*map(scan, part["text"]))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_words": n_words, "runs": runs, "collapsed": collapsed})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def run_digest(found: DataFrame) -> DataFrame:
    """The number of runs, the run with the most periods (ties: the first), and digests of all runs and the collapsed text."""
    more = lambda best, r: best["length"].isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, r: F.when(more(best, r), r).otherwise(best))
    rows = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.array_join(rows, "").alias("rows"), "collapsed").select(
        "doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("rows", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
