"""Sum-of-squares packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.llm.encoding import slices, word_encoder

PIECES = "doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, offset long"
BATCH_PIECES = 1000


class SumOfSquares:
    """Open sequences by fill level.

    A piece goes to the level, or to a new sequence, that gives the smallest sum of squared counts over
    the levels, which keeps the open sequences few and spread over many levels.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.count = np.zeros(length + 1, np.int64)
        self.open: dict[int, list[list]] = {}

    def place(self, piece: tuple) -> list | None:
        """Puts (doc_id, start, ids, doc_tokens) into a sequence; returns the sequence if that fills it."""
        size = len(piece[2])
        cost = 2 * self.count[size:] + 1
        cost[-1] = 0
        left = self.count[: self.length - size + 1]
        cost[1:] += 1 - 2 * left[1:]
        cost[1:][left[1:] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(cost))
        sequence = []
        if level:
            self.count[level] -= 1
            sequence = self.open[level].pop()
        sequence.append(piece)
        if level + size == self.length:
            return sequence
        self.count[level + size] += 1
        self.open.setdefault(level + size, []).append(sequence)
        return None

    def rest(self):
        """Joins what the open sequences hold, cut anew at full length, so that one sequence at most is padded."""
        sequence, filled = [], 0
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                for doc, start, ids, total in pieces:
                    while len(ids):
                        part = ids[: self.length - filled]
                        sequence.append((doc, start, part, total))
                        filled, start, ids = filled + len(part), start + len(part), ids[len(part) :]
                        if filled == self.length:
                            yield sequence
                            sequence, filled = [], 0
        if sequence:
            yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Packs `docs` (doc_id, text) into sequences of at most `length` tokens; one row per piece, with its token IDs.

    A sequence is the IDs of the rows with its sequence_id, in the order of their offsets.

    Each task packs its own documents online, holding only its open sequences.  Full-length stretches of a
    long document become sequences of their own and its remainder is placed.  A null or empty text is the end
    ID alone; repeated rows are packed as often as they stand; other columns are ignored.
    """

    def pack(batches):
        from pyspark import TaskContext

        base, made, levels, rows = TaskContext.get().partitionId() << 32, 0, SumOfSquares(length), []

        def emit(sequence):
            nonlocal made
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids), ids, total, base + made, offset))
                offset += len(ids)
            made += 1

        def taken():
            names = [c.split()[0] for c in PIECES.split(", ")]
            columns = dict(zip(names, zip(*rows)))
            ends = np.cumsum([0, *columns["length"]]).astype(np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(columns["ids"]).view(np.int32))
            rows.clear()
            return pa.RecordBatch.from_arrays([ids if c == "ids" else pa.array(columns[c], pa.int64()) for c in names], names=names)

        for batch in batches:
            for part in slices(batch):
                ids, starts = word_encoder(tokenizer).encode(part["text"], end_id)
                for doc, a, b in zip(part["doc_id"].to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                    for at in range(a, b, length):
                        piece = ids[at : min(at + length, b)].copy()
                        if full := levels.place((doc, at - a, piece, b - a)):
                            emit(full)
                    if len(rows) >= BATCH_PIECES:
                        yield taken()
        for sequence in levels.rest():
            emit(sequence)
            if len(rows) >= BATCH_PIECES:
                yield taken()
        if rows:
            yield taken()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
