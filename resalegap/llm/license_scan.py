"""License notices, found through a positional index of rare licence words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resalegap.llm.decontamination import split_words

# Phrases whose presence decides a label by itself.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
GPL_HEADER = (
    "under the terms of the gnu general public license as published by the free software foundation "
    "either version {} of the license or at your option any later version"
)
# Notices known by their wording: (label, template, phrases that must stand in the matched stretch).
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ["free of charge", "obtaining a copy"]),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("gpl-2", "licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    *((f"gpl-{n}", f"licensed under the general public license version {n}", ["the general public license", f"version {n}"]) for n in (2, 3)),
    *((f"gpl-{n}", GPL_HEADER.format(n), ["gnu general public license", f"version {n}"]) for n in (2, 3)),
    ("lgpl", "licensed under the gnu lesser general public license", ["lesser general public license"]),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["source and binary forms"]),
    ("apache-2", "licensed under the apache license version 2 0", ["apache license version 2"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
]
LEAST_MATCH = 0.6
SLACK = 3


def licence_words() -> set[bytes]:
    return {w for text in [*PHRASES, *(t for _, t, _ in TEMPLATES)] for w in split_words(text)}


def words_in_order(notice: list[bytes], stretch: list[bytes]) -> int:
    """The length of the longest common subsequence."""
    row = [0] * (len(stretch) + 1)
    for word in notice:
        corner = 0
        for j, other in enumerate(stretch, 1):
            corner, row[j] = row[j], corner + 1 if word == other else max(row[j], row[j - 1])
    return row[-1]


def document_frequencies(docs: DataFrame) -> tuple[int, dict[bytes, int]]:
    """How many documents there are, and how many hold each licence word; counted over all whole texts."""
    vocabulary = licence_words()

    def count(frames):
        sums: Counter = Counter()
        rows = 0
        for frame in frames:
            rows += len(frame)
            for text in frame["text"]:
                sums.update(vocabulary.intersection(split_words(text)))
        yield pd.DataFrame({"word": ["", *(w.decode() for w in sums)], "n": [rows, *sums.values()]})

    found = {r["word"]: r["n"] for r in docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return found.pop("", 0), {w.encode(): n for w, n in found.items()}


def scan_licences(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    The rarest words of each phrase and template, by inverse document frequency over the corpus, are its index
    postings (word, position).  A document's occurrences of these words vote for the place where the notice would
    begin; places with two votes within SLACK words are compared.  So many words of a template are indexed that any
    60% of it hold two of them.  A phrase must stand in full.  A template must match in at least 60% of its words, in
    order, where up to SLACK words may be added or missing, and hold its mandatory phrases; score is the best such share, 1 for a phrase, 0 for
    neither.  Null and empty texts have no words; ties between rare words go to the earlier one.
    """
    total, frequency = document_frequencies(docs)
    idf = {w: math.log((1 + total) / (1 + frequency.get(w, 0))) for w in licence_words()}
    notices = [(split_words(t), label, None) for t, label in PHRASES.items()]
    notices += [(split_words(t), label, [split_words(p) for p in must]) for label, t, must in TEMPLATES]
    postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
    for k, (words, _, must) in enumerate(notices):
        anchors = len(words) - math.ceil(LEAST_MATCH * len(words)) + 2 if must else 1
        rarest = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))[:anchors]
        for i in rarest:
            postings[words[i]].append((k, i))
    index = dict(postings)

    def holds(words: list[bytes], phrase: list[bytes]) -> bool:
        return any(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))

    def scan(text: str | None) -> tuple:
        words = split_words(text)
        votes = Counter((k, at - i) for at, w in enumerate(words) if w in index for k, i in index[w])
        places, base, labels, score = [], set(), set(), 0.0
        for (k, start), n in votes.items():
            notice, label, must = notices[k]
            if must is None:
                if start >= 0 and words[start : start + len(notice)] == notice:
                    places.append(start)
                    base.add(label)
                    score = 1.0
            elif n + sum(votes.get((k, start + d), 0) for d in range(1, SLACK + 1)) >= 2:
                stretch = words[max(0, start - SLACK) : max(0, start + len(notice) + SLACK)]
                if all(holds(stretch, p) for p in must):
                    share = words_in_order(notice, stretch) / len(notice)
                    if share >= LEAST_MATCH:
                        labels.add(label)
                        score = max(score, share)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(base | labels)), score)

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(frames):
        for frame in frames:
            out = pd.DataFrame([scan(t) for t in frame["text"]], columns=names, index=frame.index)
            out[["first_word", "last_word"]] = out[["first_word", "last_word"]].astype("Int64")
            yield pd.concat([frame[["doc_id"]], out], axis=1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
