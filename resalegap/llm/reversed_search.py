"""Ranked lexical search turned round: the queries are indexed and the documents stream through the index."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from resalegap.llm.decontamination import split_words
from resalegap.llm.storage import stored

CHUNK_WORDS = 1 << 18
CHUNK_SCORES = 1 << 21


def corpus_counts(docs: DataFrame, terms: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """How many documents have a term, how many terms all have together, and how many documents hold each of `terms`."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(frames):
        terms, holding, some, total = shared.value, Counter(), 0, 0
        for frame in frames:
            for text in frame["text"]:
                words = split_words(text)
                holding.update(terms.intersection(words))
                some, total = some + bool(words), total + len(words)
        yield pd.DataFrame({"term": [b"", b" ", *holding], "n": [some, total, *holding.values()]})

    sums = docs.select("text").mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {bytes(r["term"]): r["n"] for r in sums.collect()}
    return found.pop(b"", 0), found.pop(b" ", 0), found


def _best_documents(docs: DataFrame, items: list, best: int) -> DataFrame:
    words = [sorted(set(split_words(text))) for _, text in items]
    terms = {w: k for k, w in enumerate(sorted(set().union(*words)))}
    documents, total, holding = corpus_counts(docs, set(terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(w, 0) + 1))) for w in terms], np.int64)
    pairs = np.array(sorted((terms[w], item) for item, found in enumerate(words) for w in found), np.int64).reshape(-1, 2)
    starts = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1))
    names = [item for item, _ in items]
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights, pairs[:, 1].copy(), starts, names))

    def search(frames):
        terms, weights, holders, starts, names = shared.value
        heaps: list[list] = [[] for _ in names]
        least = np.ones(len(names), np.int64)
        most_docs = max(1, CHUNK_SCORES // max(1, len(names)))

        def update(ids: list, lengths: list[int], codes: list[list[int]]) -> None:
            of = np.repeat(np.arange(len(ids)), [len(c) for c in codes])
            keys, counts = np.unique(of * len(terms) + np.array([c for x in codes for c in x], np.int64), return_counts=True)
            doc, term = np.divmod(keys, max(1, len(terms)))
            damp = 10 + 90 * np.array(lengths, np.int64) * documents // max(1, total)
            gain = weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * damp[doc]))
            for some in np.array_split(np.arange(len(keys)), len(keys) * len(names) // (64 * CHUNK_SCORES) + 1):
                sizes = starts[term[some] + 1] - starts[term[some]]
                first = np.repeat(starts[term[some]] - np.cumsum(sizes) + sizes, sizes)
                item = holders[first + np.arange(len(first))]
                np.add.at(scores[: len(ids)], (np.repeat(doc[some], sizes), item), np.repeat(gain[some], sizes))
            for d, item in zip(*np.nonzero(scores[: len(ids)] >= least)):
                entry = (int(scores[d, item]), -math.inf if ids[d] is None else -ids[d])
                heap = heaps[item]
                if len(heap) < best:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == best:
                    least[item] = heap[0][0]
            scores[: len(ids)] = 0

        scores = np.zeros((most_docs, len(names)), np.int64)
        ids, lengths, codes, held = [], [], [], 0
        for frame in frames:
            for doc, text in zip(frame["doc_id"].astype(object), frame["text"]):
                found = split_words(text)
                ids.append(None if pd.isna(doc) else int(doc))
                lengths.append(len(found))
                codes.append([terms[w] for w in found if w in terms])
                held += len(codes[-1])
                if held > CHUNK_WORDS or len(ids) == most_docs:
                    update(ids, lengths, codes)
                    ids, lengths, codes, held = [], [], [], 0
        update(ids, lengths, codes)
        rows = [(k, names[k], None if doc == -math.inf else -doc, score) for k, heap in enumerate(heaps) for score, doc in heap]
        out = pd.DataFrame(rows, columns=["item", "item_id", "doc_id", "score"])
        out["doc_id"] = out["doc_id"].astype("Int64")
        yield out

    kind = "item long, item_id long, doc_id long, score long"
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(search, kind)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10, block_bytes: int = 8 << 20) -> DataFrame:
    """item_id, rank, doc_id and score: the `best` documents of highest positive score for each of `items` (item_id, text).

    The items' terms form an inverted index that all tasks share.  Each document's term counts pass through it once and
    update a heap of bounded size for each item; the tasks' heaps are merged at the end.  More than `block_bytes` of items
    are searched in blocks, one after the other.  A term's weight falls with the number of documents that hold it; its
    occurrences in a document saturate, later in documents that are long for the corpus.  All but the weights are whole
    numbers, so the ranks are the same on every run.  Equal scores rank by doc_id, nulls last.  Null and empty texts have
    no terms and score nothing; each row of `items` is an item and each row of `docs` a document, repeated or not.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = size // block_bytes + 1, []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = part.select(F.col("item_id").cast("long"), "text").collect()
        result = _best_documents(docs, rows, best)
        found.append(stored(result, "ranked-documents") if blocks > 1 else result)
    return reduce(DataFrame.union, found)
