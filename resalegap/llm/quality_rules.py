"""Line-first text cleaning and document quality rules, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
END_MARKS = r"[.!?:;…。！？।॥۔؟؛։።\"'”’»›)\]]\s*$"
# A menu word with at most three more words; sentences that merely start with such a word go on.
NAVIGATION = r"^\s*(?:home|menu|login|log in|sign in|sign up|next|previous|back to top|read more|share|search)\b[^\w\s'’-]*(?:\s+\S+){0,3}\s*$"
ITEM_LENGTH = 40
BOILERPLATE = (
    r"all rights reserved|terms of (?:use|service)|privacy policy|enable javascript|subscribe to our|lorem ipsum"
    r"|(?:uses?|using|accept|accept all|enable) cookies|cookie (?:policy|settings|preferences|notice|consent)"
)
NOTICE_LENGTH = 160


def line_passes(line: Column) -> Column:
    """A line of prose: closed by punctuation, mostly words without symbols, no navigation, no boilerplate.

    Navigation is a menu word with little else, or four or more short items between separators.  Boilerplate phrases
    count in lines of a notice's length only, as a whole article can be one line.
    """
    low = F.lower(line)
    symbols = F.length(line) - F.length(F.translate(line, "#*$%&|<>{}", ""))
    separators = F.length(line) - F.length(F.translate(line, "|»›", ""))
    menu = low.rlike(NAVIGATION) | ((separators >= 3) & (F.length(line) <= ITEM_LENGTH * (separators + 1)))
    notice = (F.length(line) <= NOTICE_LENGTH) & low.rlike(BOILERPLATE)
    return line.rlike(END_MARKS) & ~menu & ~notice & (20 * symbols <= F.length(line))


def clean_lines(docs: DataFrame, least_share: float = 0.5) -> DataFrame:
    """doc_id, the measures below, base_failed, clean_text (the lines that pass) and kept.

    word_chars: code points within words; n_symbols: characters of #*$%&|<>; n_dup_lines: lines with a word
    that equal an earlier line; n_repeat_words: words in 8-word windows that occur more than once in the text.
    A document is refused if it has under 20 words, if over 30% of them are in repeated windows, or if the
    lines that pass hold less than `least_share` of its text.  A null or empty text has no words and is refused.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select(F.col("doc_id").cast("long"), text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    hashes = F.when(F.size("_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
    )).otherwise(F.array().cast("array<long>"))
    hashed = base.withColumn("_hashes", hashes).withColumn("_sorted", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
    same = lambda x, i: x["h"].eqNullSafe(F.get("_sorted", i)["h"])
    twice = F.filter("_sorted", lambda x, i: same(x, i + 1) | same(x, i - 1))
    found = hashed.withColumn("_starts", F.array_sort(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - s, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    good = F.filter("_lines", line_passes)
    measured = found.select(
        "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.length(F.array_join("_lines", "")).alias("_all"), F.array_join(good, "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (F.length("clean_text") >= least_share * F.col("_all"))
    ).drop("_all")
