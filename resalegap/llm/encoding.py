"""Token IDs of whole texts, encoding each distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MARK = "\x1f"
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 100
SLICE_BYTES = 2 << 20


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _roomy(values: np.ndarray, size: int) -> np.ndarray:
    """`values`, in twice the space or more once `size` exceeds it."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(size, len(values)), values.dtype)])


class WordEncoder:
    """Encodes texts with a tokenizer that never joins across white space.

    Words repeat far more often than texts, so each distinct word is encoded once and its IDs are
    copied to every place where it stands.  The result equals encoding the whole text.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.n_ids = np.empty(1 << 16, np.uint32), np.zeros(1 << 14, np.int64), 0

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if MARK not in w] if len(self.mark) == 1 else []
        for at in range(0, len(plain), 100 * WORDS_AT_ONCE):
            part = plain[at : at + 100 * WORDS_AT_ONCE]
            joined = [f" {MARK} ".join(part[i : i + WORDS_AT_ONCE]) + f" {MARK}" for i in range(0, len(part), WORDS_AT_ONCE)]
            coded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
            ids = np.array(list(chain.from_iterable(c.ids for c in coded)), dtype=np.uint32)
            ends = np.flatnonzero(ids == self.mark[0])
            lengths = np.diff(ends, prepend=-1) - 1
            self._add(part, np.delete(ids, ends), lengths)
        for word in words if not plain else [w for w in words if MARK in w]:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            self._add([word], np.array(ids, dtype=np.uint32), np.array([len(ids)]))

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        first, end = len(self.known), self.n_ids + len(ids)
        self.ids, self.starts = _roomy(self.ids, end), _roomy(self.starts, first + len(words) + 1)
        self.ids[self.n_ids : end] = ids
        self.starts[first + 1 : first + len(words) + 1] = self.n_ids + np.cumsum(lengths)
        self.known.update(zip(words, range(first, first + len(words))))
        self.n_ids = end

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """IDs of all texts in one array, each text closed by end_id, and where each text starts."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:
            self._clear()
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(place < 0)
        new = [distinct[i] for i in unknown.tolist()]
        self._learn(new)
        place[unknown] = np.fromiter(map(self.known.get, new), np.int64, len(new))
        use = place[coded.indices.to_numpy()]
        starts = self.starts[use]
        lengths = self.starts[use + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = words.offsets.to_numpy()
        text_ends = ends[offsets - offsets[0]]
        with_end = np.insert(ids, text_ends[1:], end_id)
        return with_end, text_ends + np.arange(len(text_ends))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, so that tasks share the words it has learnt; Spark runs them in parallel."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def slices(batch: pa.RecordBatch, column: str = "text", slice_bytes: int = SLICE_BYTES):
    """Cuts a batch into runs of rows that hold about `slice_bytes` of text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + slice_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
