"""Removal of repeated and nearly repeated lines across a corpus, in SQL functions only."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resalegap.llm.components import connected_components
from resalegap.llm.storage import stored

BLOCKS = [f"block{i}" for i in range(4)]
VOTERS = 3
VOTE_BITS, COUNT_BIT = 58, 60
COMMON_LENGTH = 4
RADIUS = 72
SHORT_LINE, LONG_LINE = 12, 15
CELL_LINES = 1000
COMPARED_BY_CHARACTER = 200


def normal_words(line: Column) -> Column:
    """The line's runs of letters and digits, in lower case, with every digit as 0."""
    low = F.lower(line)
    zeros = F.when(line.rlike("[1-9]"), F.translate(low, "123456789", "000000000")).otherwise(low)
    return F.array_remove(F.split(zeros, r"[^\p{L}\p{N}]+"), "")


def sketched_lines(lines: DataFrame) -> DataFrame:
    """doc_id, pos, line, chars, words (their number) and the four blocks of a SimHash of each line's words.

    Every word belongs by its hash to one of twelve classes, every three classes to a block.  In each class the word of
    least hash votes, words of up to four letters, which most lines share, only where there is no longer one.  A bit is
    1 if over half of the block's voters set it; the two bits above count the voters.  So a changed word disturbs two
    blocks at most, and mostly none.  lines: doc_id, pos, line, chars and words, an array.
    """
    # The outer forms of explode and inline save Spark's filter for empty arrays, which would split every text twice.
    words = lines.select("doc_id", "pos", "line", "chars", F.explode_outer("words").alias("word")).where("word is not null")
    hashed = words.select(
        "doc_id", "pos", "line", "chars", F.xxhash64("word").alias("hash"), (F.length("word") <= COMMON_LENGTH).alias("common"))
    rank = F.when(F.col("common"), 1 << VOTE_BITS).otherwise(0).bitwiseOR(F.shiftrightunsigned("hash", 64 - VOTE_BITS))
    ranked = hashed.select("doc_id", "pos", "line", "chars", F.pmod("hash", F.lit(len(BLOCKS) * VOTERS)).alias("kind"), rank.alias("rank"))
    least = [F.min(F.when(F.col("kind") == k, F.col("rank"))).alias(f"vote{k}") for k in range(len(BLOCKS) * VOTERS)]
    found = ranked.groupBy("doc_id", "pos", "line", "chars").agg(F.count("*").alias("words"), *least)

    def block(votes: list[str]) -> Column:
        count = sum((F.col(v).isNotNull().cast("long") for v in votes), F.lit(0))
        a, b, c = (F.coalesce(v, F.lit(0)) for v in votes)
        most = F.when(count == 1, a.bitwiseOR(b).bitwiseOR(c)).otherwise(a.bitwiseAND(b).bitwiseOR(b.bitwiseAND(c)).bitwiseOR(a.bitwiseAND(c)))
        return most.bitwiseOR(F.shiftleft(count, COUNT_BIT))

    blocks = [block([f"vote{VOTERS * i + k}" for k in range(VOTERS)]).alias(name) for i, name in enumerate(BLOCKS)]
    return found.select("doc_id", "pos", "line", "chars", "words", *blocks)


def file_keys() -> Column:
    """The keys of all files that a line with `words` and the four blocks belongs to, with nulls between them.

    Lines from 12 words are filed under each block that tells lines apart, lines under 15 words under each two blocks with
    two voters or more, as one block holds too few of their words.  Lines of 12 to 14 words are filed both ways, so that
    they meet either kind.  A block of one or two short words stands in ever more unlike lines as a corpus grows, so it
    counts only together with another such block, whatever the line's length.
    """
    count = lambda name: F.shiftrightunsigned(name, COUNT_BIT)
    telling = lambda name: (count(name) > 2) | (count(name) > 0) & (F.col(name).bitwiseAND(F.lit(1 << VOTE_BITS)) == 0)
    keys = [F.when((F.col("words") >= SHORT_LINE) & telling(b), F.xxhash64(F.lit(b), b)) for b in BLOCKS]
    keys += [F.when(((F.col("words") < LONG_LINE) | ~telling(a) & ~telling(b)) & (count(a) + count(b) > 1), F.xxhash64(F.lit(a + b), a, b))
             for a, b in combinations(BLOCKS, 2)]
    return F.array(*keys)


def block_keys(lines: DataFrame) -> DataFrame:
    """line, chars and key, one row for each file that a line belongs to."""
    return lines.select("line", "chars", F.explode(file_keys()).alias("key")).where("key is not null")


def within(a: Column | str, b: Column | str, allowed: Column | str) -> Column:
    """Whether two strings are at most `allowed` edits apart; small distances are tried first, as they cost less."""
    most = F.col(allowed) if isinstance(allowed, str) else allowed
    steps = [F.call_function("levenshtein", a, b, F.floor(most / part).cast("int")) >= 0 for part in (64, 8, 1)]
    return steps[0] | steps[1] | steps[2]


def texts_of_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The `lines` (line, first, words, blocks) with the length of their normal form, read at the line's first place only.

    Lines that are compared by character have it as text, longer ones codes: one character for each word, taken from the
    word's hash.  Lines that may meet either kind have both.
    """
    wanted = stored(lines.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("line", "first.pos", F.col("words").alias("n_words"), *BLOCKS)).alias("wanted")), "wanted-lines")
    found = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("wanted", F.split("text", "\n").alias("lines"))
    cut = F.transform("wanted", lambda w: F.struct(w.alias("of"), normal_words(F.get("lines", w["pos"])).alias("words")))
    words = found.select(F.inline_outer(cut)).where(F.xxhash64("words") == F.col("of.line"))
    code = lambda w: F.hex(F.pmod(F.xxhash64(w), F.lit(0xC800)) + 0x1000)  # always four digits, never half a surrogate pair
    joined = F.array_join("words", " ")
    length = F.length(joined)
    text = F.when(length <= COMPARED_BY_CHARACTER, joined)
    codes = F.when(length >= COMPARED_BY_CHARACTER // 2, F.decode(F.unhex(F.array_join(F.transform("words", code), "")), "UTF-16BE"))
    return words.select("of.line", F.col("of.n_words").alias("words"), *[f"of.{b}" for b in BLOCKS],
                        length.alias("length"), text.alias("text"), codes.alias("codes"))


def blocks_near(one: str, other: str) -> Column:
    """Whether two lines may be similar by their SimHashes; the columns of each line end in `one` and `other`.

    Of lines from 12 words that share one block by chance the other blocks differ in half of their bits.
    """
    bits = sum((F.bit_count(F.col(b + one).bitwiseXOR(F.col(b + other))) for b in BLOCKS), F.lit(0))
    return (F.least("words" + one, "words" + other) < SHORT_LINE) | (bits <= RADIUS)


def texts_near(one: str, other: str, least_similarity: float) -> Column:
    """Whether the edit similarity of two lines suffices; the columns of each line end in `one` and `other`.

    Up to 200 characters the edits of characters count, in longer lines those of whole words, which keeps even the longest
    line affordable.
    """
    longest = F.greatest("length" + one, "length" + other)
    a, b = (F.when(longest > COMPARED_BY_CHARACTER, F.col("codes" + x)).otherwise(F.col("text" + x)) for x in (one, other))
    allowed = F.floor(F.greatest(F.length(a), F.length(b)) * (1 - least_similarity) + 1e-9)
    return (F.least("length" + one, "length" + other) >= least_similarity * longest - 1) & within(a, b, allowed)


def verified(pairs: DataFrame, texts: DataFrame, least_similarity: float) -> DataFrame:
    """The `pairs` (a, b) of lines whose edit similarity suffices.  texts: as `texts_of_lines` gives them.

    Pairs whose SimHashes lie too far apart, in all blocks together, are not read further.  Pairs are few bytes but much
    work, so they are dealt to all tasks whatever their size.
    """
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sides = [texts.select([F.col(c).alias(side if c == "line" else f"{c}_{side}") for c in texts.columns]) for side in "ab"]
    both = pairs.repartition(tasks, "a", "b").join(sides[0], "a").join(sides[1], "b")
    return both.where(blocks_near("_a", "_b") & texts_near("_a", "_b", least_similarity)).select("a", "b")


def similar_lines(docs: DataFrame, lines: DataFrame, least_similarity: float) -> DataFrame:
    """line and component, for lines that share a block with another: the groups that links between lines form.

    Two distinct lines are linked if they share a file of `block_keys` and their edit similarity suffices.  Each line is
    first compared with the first and the last line of its files.  These links form groups, and only pairs that the
    groups leave apart are compared after that.  A file of one group is done, so a large group of similar lines costs a
    few comparisons a line and never yields its pairs.  A file of many lines is cut into cells that are joined apart.
    Lines meet there with their texts, so only links leave the join: unlike lines that share a file, whose pairs grow
    with the square of the file, are never written or sent on.
    lines: line, first, chars, words and the blocks.
    """
    filed = block_keys(lines)
    ends = filed.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high"), F.count("*").alias("size"))
    shared = stored(filed.join(stored(ends.where("low <> high"), "line-files"), "key"), "shared-lines")
    texts = stored(texts_of_lines(docs, lines.join(shared.select("line").distinct(), "line", "left_semi")), "line-texts")

    first_pairs = shared.select("line", F.explode(F.array("low", "high")).alias("end")).where("line <> end").select(
        F.least("line", "end").alias("a"), F.greatest("line", "end").alias("b")).distinct()
    links = stored(verified(first_pairs, texts, least_similarity), "line-links")
    groups = connected_components(links).withColumnRenamed("node", "line")
    members = stored(
        shared.select("key", "line", "chars", "size").join(groups, "line", "left").withColumn("component", F.coalesce("component", "line")),
        "line-groups",
    )

    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    cells = F.ceil(F.col("size") / CELL_LINES).cast("int")
    compared = ["line", "chars", "component", "keys", *[c for c in texts.columns if c != "line"]]
    open_files = members.join(mixed.select("key", "main"), "key").join(texts.withColumn("keys", file_keys()), "line").withColumn("cells", cells)
    one = open_files.withColumn("cell", F.pmod("line", "cells").cast("int"))
    others = open_files.where("component <> main").select(
        "key", *[F.col(c).alias(f"{c}_b") for c in compared], F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"))
    longest = F.greatest("chars", "chars_b")
    first_shared = F.array_min(F.array_intersect("keys", "keys_b")) == F.col("key")  # lines that share several files are compared in one
    linked = one.join(others, ["key", "cell"]).where(
        (F.col("component") != F.col("component_b")) & ((F.col("component") == F.col("main")) | (F.col("line") < F.col("line_b")))
        & (F.least("chars", "chars_b") >= longest * least_similarity - 1) & blocks_near("", "_b") & first_shared
        & texts_near("", "_b", least_similarity)
    )
    joined = stored(linked.select(
        F.least("component", "component_b").alias("a"), F.greatest("component", "component_b").alias("b")).distinct(), "group-links")
    merged = connected_components(joined).toDF("component", "merged")
    return members.select("line", "component").distinct().join(merged, "component", "left").select(
        "line", F.coalesce("merged", "component").alias("component")
    )


def repeated_lines(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """doc_id and removed: the positions (from 0) of its lines that repeat, or nearly repeat, an earlier line.

    Of each connected group of similar lines the occurrence with the smallest (doc_id, position) stays.  Lines
    without a letter or digit are never removed.  Lines are told apart by a 64-bit hash of their words.
    """
    lines = (
        docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("pos", "raw"))
        .select("doc_id", "pos", F.length("raw").alias("chars"), normal_words(F.col("raw")).alias("words"))
        .withColumn("line", F.xxhash64("words"))
    )
    places = stored(sketched_lines(lines), "lines")
    distinct = stored(places.groupBy("line").agg(
        F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n"), *[F.min(c).alias(c) for c in ("chars", "words", *BLOCKS)]
    ), "distinct-lines")
    groups = similar_lines(docs, distinct, least_similarity)
    named = distinct.select("line", "first", "n").join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    kept = named.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("total")).where("total > 1")
    repeated = named.join(kept, "component").select("line", "kept")
    return stored(
        places.select("doc_id", "pos", "line").join(repeated, "line").where(F.struct("doc_id", "pos") != F.col("kept"))
        .groupBy("doc_id").agg(F.collect_list("pos").alias("removed")), "removed-lines"
    )


def remove_repeated_lines(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """`docs` with `text` freed of repeated lines; adds n_lines and n_removed.

    A null text stays null with 0 lines, an empty one stays empty.  A document may lose all its lines.  Columns
    of `docs` with the names of the added ones are replaced, all others are kept, whatever their names.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    whole = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct(*[docs[c] for c in columns]).alias("doc"))
    cuts = repeated_lines(docs, least_similarity).withColumnRenamed("doc_id", "id")
    joined = whole.join(cuts, "id", "left").withColumn("lines", F.split("doc.text", "\n"))
    left = F.array_join(F.filter("lines", lambda x, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(left)
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in columns],
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.array_size("removed"), F.lit(0)).alias("n_removed"),
    )
