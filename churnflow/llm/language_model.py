"""Language-model scores from a log-frequency Bloom filter.

The filter stores no n-gram, only whether (n-gram, level) was inserted. An n-gram's count is rounded to a level
on a logarithmic scale and inserted once for every level up to its own, so a reader finds the count by asking
for level after level until one is missing. Frequent n-grams cost a few more bits, rare ones about two bytes.

A filter sometimes answers for word pairs that never occurred. There are so many possible pairs that these answers
would outweigh the real ones, so each word's expected share of them is added to the count that its pairs are divided
by: the probabilities after any word add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage

END = b"\n"  # closes every text and stands before its first word; no word holds white space
BITS = 16  # of the filter for each inserted level: about one false answer in two hundred
HEAD = 300_000  # most frequent words, whose exact counts are sent to the workers (5 MB)
FILTER_MB = 512  # most that one filter may take; more word pairs are spread over several, and texts read once for each
SHARD = 500_000  # inserted levels in one piece of the filter, built by one task
CHUNK = 1_000_000  # tokens counted at once: the more, the fewer rows are shuffled
LOOKED_UP = 200_000  # tokens looked up in the filter at once, for which a worker holds many arrays of that length
REMEMBERED = 200_000  # words whose hashes a worker keeps, about 40 MB


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """The hash of each word with the one before it; texts follow each other, parted by END."""
    before = np.concatenate(([np.uint64(xxhash.xxh64_intdigest(END))], words[:-1]))
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words)


class Scale:
    """Levels of counts, `base` times apart, up to 10^17. `values` holds the count that stands for each level: the
    geometric middle of its whole numbers."""

    def __init__(self, base: float):
        self.least = np.unique(np.ceil(base ** np.arange(40 / np.log(base)) - 1e-6))
        self.values = np.concatenate(([0.0], np.sqrt(self.least[:-1] * (self.least[1:] - 1))))
        self.top = len(self.values) - 1

    def level(self, count: np.ndarray) -> np.ndarray:
        """Counts to levels: 1, 2, 3 and on; 0 for 0."""
        return np.minimum(np.searchsorted(self.least, count, side="right"), self.top)


WORDS, PAIRS = Scale(1.2), Scale(1.4)  # all pairs after a word are divided by its count, so words are rounded less


def _tokens(hashes: WordHashes, texts: Iterator[bytes], chunk: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts of about `chunk` tokens at a time as (number of texts, token hashes, tokens in each text)."""
    parts, sizes, total = [], [], 0
    for text in texts:
        words = text.lower().split()  # bytes: A-Z only, ASCII white space only
        words.append(END)
        parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
        sizes.append(len(words))
        total += len(words)
        if len(hashes) > REMEMBERED:
            hashes.clear()
        if total >= chunk:
            yield len(sizes), np.concatenate(parts), np.array(sizes)
            parts, sizes, total = [], [], 0
    if sizes:
        yield len(sizes), np.concatenate(parts), np.array(sizes)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = (t for batch in batches for t in batch.column(0).to_pylist())
    for _, words, _ in _tokens(WordHashes(), texts):
        for pair, grams in ((False, words), (True, pair_hashes(words))):
            found, times = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), pair)), pa.array(found.view(np.int64)), pa.array(times)], ["pair", "gram", "n"])


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(pair, gram, n) of all words and word pairs in `texts` (column text, binary).
    Counts are summed within tasks first, so a frequent word is a few rows in the shuffle."""
    return (texts.mapInArrow(_count, "pair boolean, gram long, n long").groupBy("pair", "gram")
            .agg(F.sum("n").alias("n")))


class LogFrequencyFilter:
    """The filter as the workers read it: pieces of 64-bit words, one word for all bits of an entry."""

    def __init__(self, pieces: DataFrame, shards: int, scale: Scale):
        """From the written pieces (shard, size, words), fetched a partition at a time into one array."""
        self.top, self.sizes = scale.top, np.ones(shards, dtype=np.uint64)
        for row in pieces.select("shard", "size").collect():
            self.sizes[row["shard"]] = row["size"]
        self.begins = np.concatenate(([0], np.cumsum(self.sizes)[:-1])).astype(np.uint64)
        self.words = np.zeros(int(self.sizes.sum()), dtype=np.uint64)
        for row in pieces.select("shard", "words").toLocalIterator():
            begin = int(self.begins[row["shard"]])
            self.words[begin:begin + len(row["words"]) // 8] = np.frombuffer(row["words"], dtype=np.uint64)

    @staticmethod
    def entry(grams: np.ndarray, at: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where an entry lies (still to be reduced to a piece's size) and its five bits."""
        x = mixed(grams + np.uint64(0x9E3779B97F4A7C15) * np.asarray(at, dtype=np.uint64))
        one, six = np.uint64(1), np.uint64(63)
        bits = one << (x & six)
        for shift in (6, 12, 18, 24):
            bits = bits | one << (x >> np.uint64(shift) & six)
        return x >> np.uint64(30), bits

    @classmethod
    def piece(cls, grams: np.ndarray, levels: np.ndarray) -> bytes:
        """The words of one piece, all levels of its n-grams inserted."""
        words = np.zeros(max(1, int(levels.sum()) * BITS // 64), dtype=np.uint64)
        for at in range(1, int(levels.max()) + 1):
            place, bits = cls.entry(grams[levels >= at], at)
            np.bitwise_or.at(words, place % np.uint64(len(words)), bits)
        return words.tobytes()

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The level of each n-gram; 0 if it was not inserted."""
        found = np.zeros(len(grams), dtype=np.int64)
        shard = (grams % np.uint64(len(self.sizes))).astype(np.int64)
        left, begins, sizes = np.arange(len(grams)), self.begins[shard], self.sizes[shard]
        for at in range(1, self.top + 1):
            place, bits = self.entry(grams, at)
            held = self.words[begins + place % sizes] & bits == bits
            left, grams, begins, sizes = left[held], grams[held], begins[held], sizes[held]
            if not len(left):
                break
            found[left] = at
        return found

    def false_share(self) -> float:
        """How often the filter answers for an n-gram that was never inserted."""
        return float(np.mean(self.levels(mixed(np.arange(1, 200_001, dtype=np.uint64))) > 0))


class Counts:
    """Counts of all words and of one part of the word pairs: those whose hash, in its upper 16 bits, leaves
    `part` when divided by `parts`."""

    def __init__(self, words: LogFrequencyFilter, pairs: LogFrequencyFilter, part: int, parts: int):
        self.words, self.pairs, self.part, self.parts = words, pairs, part, parts

    def levels(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For whole texts: the tokens whose pair belongs to this part, and for each of them the levels of the word
        before, of the word and of the pair."""
        distinct, back = np.unique(words, return_inverse=True)
        own = self.words.levels(distinct)[back]
        before = np.concatenate((own[-1:], own[:-1]))  # every text ends with END, which also stands before the next
        grams = pair_hashes(words)
        at = np.arange(len(words)) if self.parts == 1 else np.flatnonzero((grams >> np.uint64(48)) % np.uint64(self.parts) == self.part)
        pairs, back = np.unique(grams[at], return_inverse=True)
        return at, before[at], own[at], self.pairs.levels(pairs)[back]


class Model:
    """Interpolated word-pair probabilities. They depend on levels alone.

    `known` holds the number of distinct words on each level, `once` that of words seen once, and `false` is the share
    of word pairs that a filter wrongly answers for."""

    def __init__(self, tokens: int, once: int, known: np.ndarray, false: float):
        self.tokens = tokens
        # A word not seen in training is as likely as all the words seen once were.
        self.unseen = (once + 1) / (tokens + 2)
        self.weights = np.zeros(WORDS.top + 1)
        # What wrong answers add, over all words, to the pairs of a word on each level.
        most = np.minimum(WORDS.values[:, None], WORDS.values)
        steps = np.diff(np.minimum(PAIRS.values[:, None, None], most), axis=0)
        self.wrong = (steps * false ** np.arange(1, PAIRS.top + 1)[:, None, None]).sum(axis=0) @ known

    def parts(self, before: np.ndarray, own: np.ndarray, pair: np.ndarray, less: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """For each token: probability by frequency, probability after the word before. `less` takes the text's own
        occurrence out of the counts."""
        seen = np.maximum(WORDS.values[own] - less, 0.0)
        alone = np.where(seen > 0, (1 - self.unseen) * seen / max(1, self.tokens), self.unseen)
        first = WORDS.values[before]
        together = np.minimum(PAIRS.values[pair], np.minimum(first, WORDS.values[own]))  # no pair is more frequent than its words
        after = np.maximum(together - less, 0.0) / (np.maximum(first - less, 1.0) + self.wrong[before])
        return np.minimum(alone, 1.0), np.minimum(after, 1.0)

    def fit(self, before: np.ndarray, own: np.ndarray, pair: np.ndarray, times: np.ndarray) -> None:
        """Choose, for each level of the word before, how far to trust word pairs: the weight under which the
        training texts, each occurrence taken out of the counts, are likeliest. `times` tells how often the levels
        met."""
        alone, after = self.parts(before, own, pair, less=1)
        grid = np.linspace(0.0, 0.95, 20)
        gains = np.stack([np.log(w * after + (1 - w) * alone) * times for w in grid])
        total = gains.sum(axis=1)
        for at in np.unique(before[before > 0]):
            # Few observations lean on what is best over all levels.
            self.weights[at] = grid[np.argmax(gains[:, before == at].sum(axis=1) + total * (100 / times.sum()))]

    def log10(self, before: np.ndarray, own: np.ndarray, pair: np.ndarray) -> np.ndarray:
        alone, after = self.parts(before, own, pair)
        weight = self.weights[before]
        return np.log10(weight * after + (1 - weight) * alone)


def token_scores(model: Model, counts: Counts, words: np.ndarray) -> np.ndarray:
    """The log10 probability of each token whose pair is in `counts`, and 0 for the others."""
    at, *levels = counts.levels(words)
    out = np.zeros(len(words))
    out[at] = model.log10(*levels)
    return out


def _tally(sent):
    """How often the levels of the word before, of the word and of their pair meet in texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (t for batch in batches for t in batch.column(0).to_pylist())
        for _, words, _ in _tokens(WordHashes(), texts, LOOKED_UP):
            _, before, own, pair = sent.value.levels(words)
            met, times = np.unique((before * (WORDS.top + 1) + own) * (PAIRS.top + 1) + pair, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(times)], ["levels", "n"])

    return run


def _score_part(model, sent):
    """What the word pairs of a further part add to the score of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            done = 0
            for texts, words, sizes in _tokens(hashes, iter(batch.column(1).to_pylist()), LOOKED_UP):
                begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
                scores = np.add.reduceat(token_scores(model.value, sent.value, words), begins)
                yield pa.RecordBatch.from_arrays([batch.column(0)[done:done + texts], pa.array(scores)], ["key", "more"])
                done += texts

    return run


def _score(model, sent, head):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = head.value
        row = TaskContext.get().partitionId() << 40
        hashes = WordHashes()
        for batch in batches:
            done = 0
            for texts, words, sizes in _tokens(hashes, iter(batch.column(1).to_pylist()), LOOKED_UP):
                begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
                at = np.minimum(np.searchsorted(common, words), max(0, len(common) - 1))
                is_common = common[at] == words if len(common) else np.zeros(len(words), dtype=bool)
                logs = np.where(is_common, np.log10(counts[at] + 1.0), 0.0) if len(common) else np.zeros(len(words))
                rare = np.add.reduceat((~is_common).astype(np.int64), begins)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + texts)), batch.column(0)[done:done + texts], pa.array(sizes),
                     pa.array(np.add.reduceat(token_scores(model.value, sent.value, words), begins)), pa.array(np.add.reduceat(logs, begins)),
                     pa.array(sizes - rare),
                     pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(rare))).astype(np.int32)),
                                              pa.array(words[~is_common].view(np.int64)))],
                    ["row", "id", "n_tokens", "score", "logs", "known", "rare"])
                row += texts
                done += texts

    return run


def build_filter(counts: DataFrame, entries: int, scale: Scale) -> LogFrequencyFilter:
    """The filter of n-grams and their counts, built on the executors in pieces."""
    shards = max(16, -(-entries // SHARD))

    def build(rows: pa.Table) -> pa.Table:
        grams = rows["gram"].to_numpy().view(np.uint64)
        words = LogFrequencyFilter.piece(grams, scale.level(rows["n"].to_numpy()))
        return pa.table({"shard": [int(grams[0] % np.uint64(shards))], "size": [len(words) // 8], "words": pa.array([words], pa.binary())})

    # The remainder of the unsigned hash, as the readers compute it.
    signed = F.pmod(F.col("gram"), F.lit(shards)) + F.when(F.col("gram") < 0, (1 << 64) % shards).otherwise(0)
    pieces = counts.select("gram", "n", F.pmod(signed, F.lit(shards)).alias("shard")).groupBy("shard").applyInArrow(
        build, "shard long, size long, words binary")
    return LogFrequencyFilter(stage(counts.sparkSession, pieces, "filter"), shards, scale)


class Filters:
    """The filter of all words and those of the word pairs, of which one at a time is held and sent to the workers."""

    def __init__(self, counts: DataFrame, word_entries: int, pair_entries: int, filter_mb: int):
        self.counts, self.pair_entries = counts, pair_entries
        self.parts = max(1, int(np.ceil(pair_entries * BITS / 8e6 / filter_mb)))
        self.words = build_filter(counts.where("NOT pair"), word_entries, WORDS)
        self.held, self.sent, self.false = None, None, {}

    def part(self, k: int):
        """The `Counts` of part `k` as a broadcast. It ends that of the part before, whose results must be written by then."""
        if self.held != k:
            if self.sent is not None:
                self.sent.destroy()
            own = F.col("pair") & (F.shiftrightunsigned("gram", 48) % self.parts == k)
            pairs = build_filter(self.counts.where(own), self.pair_entries // self.parts, PAIRS)
            self.false[k] = pairs.false_share()
            self.held, self.sent = k, self.counts.sparkSession.sparkContext.broadcast(Counts(self.words, pairs, k, self.parts))
        return self.sent


def train(counts: DataFrame, texts: DataFrame, filter_mb: int = FILTER_MB) -> tuple[Model, Filters, int, int]:
    """Build the filters from `count_ngrams` on the executors, and fit the weights on all `texts` (column text,
    binary), of which only a table of how often levels meet reaches the driver.

    Gives the model, the filters, the number of distinct words, and the least count that at most HEAD words reach. If
    the word pairs would take over `filter_mb`, they are spread over several filters."""
    rounded = F.pow(F.lit(2.0), F.floor(F.log2(F.col("n").cast("double")))).cast("long")
    table = counts.groupBy("pair", F.when(F.col("n") < 1000, F.col("n")).otherwise(rounded).alias("times")).agg(
        F.count("*").alias("grams"), F.sum("n").alias("n")).toPandas()
    words, pairs = table[~table["pair"]], table[table["pair"]]
    entries = lambda own, scale: int((own["grams"] * scale.level(own["times"].to_numpy())).sum())
    filters = Filters(counts, entries(words, WORDS), entries(pairs, PAIRS), filter_mb)
    met = [texts.mapInArrow(_tally(filters.part(k)), "levels long, n long").groupBy("levels").agg(F.sum("n").alias("n")).toPandas()
           for k in range(filters.parts)]
    known = np.bincount(WORDS.level(words["times"].to_numpy()), weights=words["grams"].to_numpy(), minlength=WORDS.top + 1)
    model = Model(int(words["n"].sum()), int(words.loc[words["times"] == 1, "grams"].sum()), known, float(np.mean(list(filters.false.values()))))
    levels, times = (np.concatenate([m[c].to_numpy(dtype=np.int64) for m in met]) for c in ("levels", "n"))
    if len(levels):
        words_met, pair = np.divmod(levels, PAIRS.top + 1)
        model.fit(*np.divmod(words_met, WORDS.top + 1), pair, times)
    frequent = words.sort_values("times", ascending=False)
    least = frequent.loc[frequent["grams"].cumsum() <= HEAD, "times"].min()
    return model, filters, int(words["grams"].sum()), int(least) if least == least else 2 ** 62


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                filter_mb: int = FILTER_MB) -> DataFrame:
    """Per row of `docs`: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words of the lower-cased text and one end mark. The model learns from the rows where
    `training` holds (null counts as true) and gives `score`, the log10 probability of the text. `base_score`
    is the same under exact single-word counts with one added to each. Null and empty texts are one end mark.
    Repeated rows each give a row, an empty table gives none, and columns not named are not read.

    Every training row is counted, and every word pair is kept. If the pairs outgrow one filter of `filter_mb`, each
    further filter reads the texts once more and adds its pairs' share to their scores; the driver and the workers hold
    one at a time. Exact counts of the most
    frequent words go to the workers; those of all other words are joined on, which leaves few rows to shuffle."""
    spark = docs.sparkSession
    learn = F.coalesce(training, F.lit(True))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.struct(F.col(id_col).alias("id"), (~learn).alias("held_out")).alias("id"), text.alias("text"))
    known = rows.where("NOT id.held_out").select("text")
    counts = stage(spark, count_ngrams(known), "ngrams")
    words = counts.where("NOT pair")
    model, filters, distinct, least = train(counts, known, filter_mb)
    tokens, model = model.tokens, spark.sparkContext.broadcast(model)
    common = words.where(F.col("n") >= least).select("gram", "n").toPandas()
    grams = common["gram"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(grams)
    head = spark.sparkContext.broadcast((grams[order], common["n"].to_numpy(dtype=np.float64)[order]))
    if filters.parts > 1:
        rows = rows.withColumn("id", F.struct("id.*", F.md5("text").alias("key")))
    kind = rows.schema["id"].dataType.simpleString()
    scored = stage(spark, rows.mapInArrow(
        _score(model, filters.part(0), head),
        f"row long, id {kind}, n_tokens long, score double, logs double, known long, rare array<long>"), "scores")
    if filters.parts > 1:
        # Equal texts have equal scores, so one of each is enough.
        more = [stage(spark, rows.select("id.key", "text").mapInArrow(_score_part(model, filters.part(k)), "key string, more double")
                      .groupBy("key").agg(F.max("more").alias("more")), "more-scores") for k in range(1, filters.parts)]
        more = reduce(DataFrame.union, more).groupBy("key").agg(F.sum("more").alias("more"))
        scored = scored.join(more, F.col("id.key") == F.col("key")).withColumn("score", F.col("score") + F.col("more"))
    rare = (scored.select("row", F.explode("rare").alias("gram")).join(words.select("gram", "n"), "gram")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"), F.count("*").alias("rare_known")))
    zero = F.lit(0)
    base = F.col("logs") + F.coalesce("rare_logs", zero) - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id.id").alias(id_col), F.col("id.held_out").alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", zero)).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), "score")
