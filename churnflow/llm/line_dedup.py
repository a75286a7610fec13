"""Repeated lines, exact or within a few edits, by a join on segments.

Cut a line into one segment more than the edits allowed: a line within that many edits holds at least one segment
unchanged, near its old place. So lines meet over the segments of one and the substrings of the other, looked for
only at the places that the difference in length leaves possible. Lines that meet are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage
from churnflow.llm.components import components

MAX_EDITS = 2
MIN_CHARS = 20  # shorter lines repeat only if they are equal: two edits would turn one word into another
SENT = 2_000_000  # 64-bit values that may be sent to all tasks (32 MB); more are joined by a shuffle


def lines_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, at, line, digest) of every line that is not blank."""
    return (docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("at", "line"))
            .where(F.trim("line") != "").withColumn("digest", F.xxhash64("line", F.length("line"))))


def segment_keys(line: Column, edits: int) -> list[Column]:
    """Keys of the substrings of a line that may equal a segment of a line as long or up to `edits` characters
    shorter; the line's own `edits` + 1 segments come first. A key holds the length of the segmented line and the
    segment's number."""
    size, parts = F.length(line), edits + 1
    own, others = [], []
    for shorter in range(parts):
        length = size - shorter
        for n in range(parts):
            begin = F.floor(length * n / parts).cast("int")
            width = F.floor(length * (n + 1) / parts).cast("int") - begin
            # Edits before the segment move it by at most n places; those after it leave at most edits - n.
            low, high = max(-n, shorter - (edits - n)), min(n, shorter + (edits - n))
            for shift in range(low, high + 1):
                key = F.xxhash64(length, F.lit(n), F.substr(line, begin + F.lit(shift + 1), width))
                (others if shorter or shift else own).append(key)
    return own + others


def edit_distance(a: Column, b: Column, edits: int) -> Column:
    """The edit distance of two texts whose lengths differ by at most `edits`; any value above `edits` if it is more.

    Only the diagonals that can matter are computed, all cells of a column at once: bit k of a word stands for
    row (column - edits + k), and words hold where values rise or fall from one row to the next."""
    width = 2 * edits + 1
    full = (1 << width) - 1
    let = lambda value, use: F.transform(F.array(value), use)[0]
    either = lambda x, y: x.bitwiseOR(y)
    long = lambda n: F.lit(n).cast("long")

    def distance(t: Column) -> Column:
        def step(s: Column, j: Column) -> Column:
            rise, fall = either(F.shiftright(s["rise"], 1), F.lit(1 << (width - 1))), F.shiftright(s["fall"], 1)
            equal = long(0)
            for k in range(width):
                same = F.get(t["left"], j + F.lit(k - edits)) == F.get(t["right"], j)
                equal = equal + F.when(same, long(1 << k)).otherwise(long(0))

            def after(kept: Column) -> Column:  # kept: cells equal to the one before them on their diagonal
                up = F.shiftleft(either(fall, F.bitwise_not(either(kept, rise))).bitwiseAND(F.lit(full)), 1)
                down = F.shiftleft(kept.bitwiseAND(rise), 1)
                grown = (j + t["offset"] >= 0) & (kept.bitwiseAND(t["goal"]) == 0)
                return F.struct(either(down, F.bitwise_not(either(kept, up))).bitwiseAND(F.lit(full)).alias("rise"),
                                kept.bitwiseAND(up).bitwiseAND(F.lit(full)).alias("fall"),
                                (s["distance"] + grown.cast("long")).alias("distance"))

            kept = let(equal, lambda e: either(either((e.bitwiseAND(rise) + rise).bitwiseXOR(rise), e), fall).bitwiseAND(F.lit(full)))
            return F.when(s["distance"] > edits, s).otherwise(let(kept, after))

        start = F.struct(long(full - (1 << (edits + 1)) + 1).alias("rise"), long((1 << (edits + 1)) - 1).alias("fall"),
                         F.abs(t["offset"]).cast("long").alias("distance"))
        return F.aggregate(F.sequence(F.lit(0), F.size(t["right"]) - 1), start, step, lambda s: s["distance"])

    offset = F.length(a) - F.length(b)  # the last cell lies on this diagonal
    return let(F.struct(F.split(a, "").alias("left"), F.split(b, "").alias("right"), offset.alias("offset"),
                        F.call_function("shiftleft", long(1), offset + edits).alias("goal")), distance)


def few(values: DataFrame) -> DataFrame:
    """A table of 64-bit values, marked to be sent to all tasks if it is small enough; else it is shuffled."""
    return F.broadcast(values) if values.count() <= SENT else values


def pair_mark(line: Column) -> Column:
    """64 bits, each telling whether an odd number of a line's neighbouring pairs of characters hash to it. Lines
    with few edits between them have marks that differ in few bits."""
    hashes = lambda chars: F.transform(F.sequence(F.lit(1), F.size(chars) - 1),
                                       lambda k: F.pmod(F.hash(F.get(chars, k - 1), F.get(chars, k)), F.lit(64)))
    flip = lambda mark, bit: mark.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.transform(F.array(F.split(line, "")), lambda chars: F.aggregate(hashes(chars), F.lit(0).cast("long"), flip))[0]


def with_keys(lines: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """The places of lines (id, at, digest) with their segment keys, null for lines under `min_chars` characters. Written
    in one pass over the texts; a row for each key would take twice the space."""
    keys = F.when(F.length("line") >= min_chars, F.array(*segment_keys(F.col("line"), edits)))
    return stage(lines.sparkSession, lines.select("id", "at", "digest", keys.alias("keys")), "lines")


def similar_lines(lines: DataFrame, places: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """(a, b): digests of different lines within `edits` edits of each other, from `lines_of` and `with_keys`.

    Only lines that share a segment with another are joined back to their texts, by digest; the digests are sent to
    all tasks if there are few, and shuffled otherwise. A mark of 64 bits tells most lines apart inside the join, so
    many variants of one line don't become a row for each pair."""
    spark = lines.sparkSession
    own = edits + 1  # a line's own segments come first among its keys
    keyed = places.select("digest", F.posexplode("keys").alias("n", "key")).select("key", "digest", (F.col("n") < own).alias("own"))
    # Most keys belong to one line alone; a smallest and a largest digest per key tell that without listing lines.
    shared = (keyed.groupBy("key").agg(F.min("digest").alias("low"), F.max("digest").alias("high"), F.max("own").alias("own"))
              .where("own AND low <> high").select("key"))
    shared = stage(spark, shared, "shared-segments")
    holders = stage(spark, keyed.join(few(shared), "key").distinct(), "segment-lines")
    digests = stage(spark, holders.select("digest").distinct(), "met-digests")
    texts = lines.select("digest", "line").join(few(digests), "digest", "left_semi").dropDuplicates(["digest"])
    texts = stage(spark, texts.withColumn("mark", pair_mark(F.col("line"))), "met-lines")
    marked = holders.join(texts.select("digest", "mark"), "digest")
    side = lambda c: (F.col("digest").alias(c), F.col("mark").alias(f"{c}_mark"))
    # An edit takes away or adds at most four neighbouring pairs of characters in all.
    close = (F.col("x") != F.col("y")) & (F.bit_count(F.col("x_mark").bitwiseXOR(F.col("y_mark"))) <= 4 * edits)
    one, two = marked.where("own").select("key", *side("x")).alias("one"), marked.select("key", *side("y")).alias("two")
    met = one.join(two, (F.col("one.key") == F.col("two.key")) & close).select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    left, right = texts.select(F.col("digest").alias("a"), F.col("line").alias("x")), texts.select(F.col("digest").alias("b"), F.col("line").alias("y"))
    pairs = met.join(left, "a").join(right, "b").where(F.abs(F.length("x") - F.length("y")) <= edits)
    return pairs.where(edit_distance(F.col("x"), F.col("y"), edits) <= edits).select("a", "b")


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per id of `docs`: n_lines (not blank), n_repeats, and repeats, the numbers (from 0) of the lines that repeat
    an earlier one of any document: an equal line, or one that a chain of lines within `edits` edits leads to.

    The first line of each such group, by id and then by place, is no repeat. Blank lines are never repeats.
    Lines under `min_chars` characters repeat only if equal. Null and empty texts have no lines. Rows with the
    same id are taken as one document whose lines stand side by side. An empty table gives no rows, and other
    columns are not read.

    The text is not shuffled, only digests of lines and segments. Counting and taking the smallest happen within
    tasks first, so a line that is everywhere is a few rows."""
    lines = lines_of(docs, id_col, text_col)
    places = with_keys(lines, edits, min_chars)
    groups = components(similar_lines(lines, places, edits)).withColumnRenamed("node", "digest")
    first = places.groupBy("digest").agg(F.min(F.struct("id", "at")).alias("first")).join(groups, "digest", "left")
    first = first.select("digest", "first", F.coalesce("root", "digest").alias("root"))
    earliest = first.groupBy("root").agg(F.min("first").alias("earliest"))
    known = first.join(earliest, "root").select("digest", "earliest")
    marked = places.join(known, "digest").select("id", "at", (F.struct("id", "at") != F.col("earliest")).alias("again"))
    found = marked.groupBy("id").agg(F.count("*").alias("n_lines"), F.count_if("again").alias("n_repeats"),
                                     F.array_sort(F.collect_list(F.when(F.col("again"), F.col("at")))).alias("repeats"))
    ids = docs.select(F.col(id_col).alias("doc")).distinct()
    return ids.join(found, F.col("doc").eqNullSafe(F.col("id")), "left").select(
        F.col("doc").alias(id_col), F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("n_repeats", F.lit(0)).alias("n_repeats"),
        F.coalesce("repeats", F.array().cast("array<int>")).alias("repeats"))


def without_lines(text: Column, numbers: Column) -> Column:
    """A text without the lines of the given numbers (from 0)."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(numbers, at)), "\n")
