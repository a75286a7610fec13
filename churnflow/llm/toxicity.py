"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols (insult, threat, target, negation, reported speech, other). Small transducers rewrite them in
turn: negation marks an insult or threat that is denied, reported speech one that is quoted, a target one that is aimed at
somebody. They are composed into one machine that runs once over each clause. What comes out is counted and
weighted by a regression, so a quoted insult weighs what labelled texts say it weighs. Insults are learned too:
words and word beginnings that labelled toxic texts hold far more often than others.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.catalog import stage
from churnflow.llm.logistic import Logistic

LEARN = 20_000  # labelled texts that insults and weights are learned from; all are used if there are fewer
TERMS = 5_000  # insults kept, the best supported first
STEMS = range(3, 9)  # characters of a word beginning
REMEMBERED = 500_000

#: Words of the closed classes in English, German, French and Spanish.
THREATS = ("kill kills killed killing hurt hurts hurting destroy destroys destroyed destroying shoot shoots shot shooting stab stabs "
           "stabbed stabbing burn burns burned burning beat beats beaten beating punish punishes punished punishing töten töte tötet "
           "getötet schlagen schlage schlägt geschlagen verletzen verletze verletzt tuer tue tué frapper frappe frappé brûler brûle brûlé "
           "matar mato mataré golpear golpeo golpearé quemar quemo quemaré")
TARGETS = ("you your yours he him his she her they them their people du dich dein ihr euch sie er tu toi ton vous "
           "votre il elle ils eux tú usted ustedes él ella ellos")
NEGATIONS = "not no never isn't aren't don't nobody nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún"
REPORTS = "said says called wrote quoted reported claimed sagte nannte schrieb zitierte dit appelé écrit cité dijo llamó escribió citó"

#: Symbols read: I insult, i mild insult, t threat, y target, n negation, r report, "." other; "|" ends a clause.
CLASSES = {w: s for s, words in (("t", THREATS), ("y", TARGETS), ("n", NEGATIONS), ("r", REPORTS)) for w in words.split()}
#: Symbols counted: insult and mild insult, plain or aimed (A, a), denied (N) or quoted (Q), and threats aimed (T).
COUNTED = "IiAaNQT"

Step = Callable[[int, str], tuple[int, str]]


def negation(state: int, symbol: str) -> tuple[int, str]:
    """State: words for which the latest negation still holds."""
    if symbol == "n":
        return 3, "."
    return max(0, state - 1), "N" if state and symbol in "Iit" else symbol


def reported(state: int, symbol: str) -> tuple[int, str]:
    """State: 1 after a verb of reporting, up to the end of the clause."""
    if symbol == "r":
        return 1, "."
    return state, "Q" if state and symbol in "Iit" else symbol


def aimed(state: int, symbol: str) -> tuple[int, str]:
    """State: 1 to 4, words for which a target holds; 5 to 8, the same for a threat that has no target yet."""
    if symbol == "y":
        return 4, "T" if state > 4 else "."
    if symbol == "t":
        return (0, "T") if 0 < state < 5 else (8, ".")
    after = 0 if state in (0, 1, 5) else state - 1
    return after, {"I": "A", "i": "a"}.get(symbol, symbol) if 0 < state < 5 else symbol


def composed(*steps: Step) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """One machine that does what the transducers do one after the other: its table over all reachable states."""
    table, open_states = {}, [(0,) * len(steps)]
    while open_states:
        state = open_states.pop()
        for symbol in "Iitynr.":
            after, out = [], symbol
            for step, own in zip(steps, state):
                own, out = step(own, out)
                after.append(own)
            table[state, symbol] = tuple(after), out
            if (tuple(after), ".") not in table and tuple(after) not in open_states:
                open_states.append(tuple(after))
    return table


GRAMMAR = composed(negation, reported, aimed)
START = (0, 0, 0)
CLAUSES = re.compile(r"[^|]*[Iit][^|]*")
EDGES = re.compile(r"^\W+|\W+$")


def bare(word: str) -> str:
    return EDGES.sub("", word)


def terms_of(word: str) -> list[str]:
    """What a word can be known by: itself, closed with $, and its beginnings."""
    return [word + "$"] + [word[:k] for k in STEMS if k <= len(word)]


class Symbols(dict):
    """The symbol of each word as written, worked out once; a word that ends a clause adds "|"."""

    def __init__(self, insults: dict[str, float], strong: float):
        super().__init__()
        self.insults, self.strong = insults, strong

    def __missing__(self, written: str) -> str:
        word = bare(written)
        weight = max(map(self.insults.get, terms_of(word), [0.0] * 9))
        symbol = "I" if weight >= self.strong else "i" if weight else CLASSES.get(word, ".")
        found = self[written] = symbol + "|" if written[-1] in ".!?;:" else symbol
        return found


def features(symbols: Symbols, text: str) -> list[float]:
    """Counts of what the grammar finds in a text, as they are and against its length."""
    words = text.lower().split()
    if len(symbols) > REMEMBERED:
        symbols.clear()
    found: Counter[str] = Counter()
    for clause in CLAUSES.findall("".join(map(symbols.__getitem__, words))):
        state = START
        for symbol in clause:
            state, out = GRAMMAR[state, symbol]
            if out in COUNTED:
                found[out] += 1
    length = len(words) + 1
    strong, mild = found["I"] + found["A"], found["i"] + found["a"]
    return [*(float(np.log1p(found[s])) for s in COUNTED), float(strong > 0), float(strong > 1),
            float(np.log1p(100 * strong / length)), float(np.log1p(100 * mild / length)), float(np.log(length))]


def learn_insults(labelled: DataFrame) -> dict[str, float]:
    """Terms (words and beginnings) and their log odds in toxic against other texts (columns text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by = {0: Counter(), 1: Counter()}
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                by[label].update({bare(w) for w in text.lower().split()})
            words = list(by[0].keys() | by[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([by[k][w] for w in words], pa.int64()) for k in (1, 0))],
                                             ["word", "toxic", "other"])

    words = labelled.select("text", "label").mapInArrow(count, "word string, toxic long, other long").where("word <> ''")
    size = F.length("word")
    terms = (words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .select("toxic", "other", F.explode(F.concat(F.array(F.concat("word", F.lit("$"))), F.transform(
                 F.filter(F.sequence(F.lit(STEMS[0]), F.lit(STEMS[-1])), lambda k: k <= size),
                 lambda k: F.col("word").substr(F.lit(1), k)))).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    terms = stage(labelled.sparkSession, terms.where("toxic >= 4"), "terms")
    share = labelled.agg(F.avg("label")).first()[0] or 0.5
    odds = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5)) - F.lit(float(np.log(max(share, 1e-6) / max(1 - share, 1e-6))))
    expected = (F.col("toxic") + F.col("other")) * share
    support = (F.col("toxic") - expected) / F.sqrt(expected)
    best = terms.select("term", odds.alias("odds"), support.alias("support")).where("odds >= 2 AND support >= 4")
    return {r["term"]: r["odds"] for r in best.orderBy(F.desc("support"), "term").limit(TERMS).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", learn: int = LEARN) -> DataFrame:
    """Per row of `docs`: id, held_out (`training` does not hold), score (0 to 1, higher: likelier toxic), predicted.

    Learns from at most `learn` labelled rows where `training`, a condition on the id, holds; copies of a text
    count once. Null and empty texts get the score of a text without matches. Without labels every text gets
    the same score. Null labels and ids teach nothing. Repeated rows each give a row, an empty table gives
    none, and other columns are never read. Scoring is one pass without a shuffle."""
    spark = docs.sparkSession
    taught = (labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).where(training)
              .where("label IN (0, 1)").select(F.col(id_col).alias("taught_id"), "label"))
    share = learn / max(1, taught.count())
    # At most `learn` ids, so this side is small at any size of the input. Their hashes choose them, the same ones in every run.
    place = F.abs(F.xxhash64("taught_id") / F.lit(2.0 ** 63))
    chosen = F.broadcast(taught.where(place <= share).orderBy(place, "taught_id", "label").limit(learn))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(~training, F.lit(False)).alias("held_out"), text.alias("text"))
    labelled = stage(spark, rows.join(chosen, F.col("id") == F.col("taught_id")).select("text", "label")
                     .dropDuplicates(["text"]), "labelled")
    insults = learn_insults(labelled)
    strong = 4.5

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(insults, strong)
        for batch in batches:
            found = [features(symbols, t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    seen = labelled.select("text", "label").mapInArrow(measure, "x array<double>, label int").toPandas()
    width = len(features(Symbols({}, strong), ""))
    model = Logistic(np.array(seen["x"].tolist(), dtype=float).reshape(-1, width), seen["label"].to_numpy(dtype=float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(insults, strong)
        for batch in batches:
            found = np.array([features(symbols, t) for t in batch.column(2).to_pylist()], dtype=float).reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(model.chance(found))], ["id", "held_out", "score"])

    scored = rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
