"""Stages of the corpus pipeline on rows made up here, with null and repeated ids."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as stages

GOOD = "The river runs quietly past the old stone bridge, and every morning the baker opens her shop beside it number"
POOR = "### $$$ @@@ ||| ~~~ ^^^ ### $$$ %%% ### &&& ***"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("tables"))
    labels = [(n, int(n % 2 == 0)) for n in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(
        f"{where}/benchmark.parquet")
    return where


def kept(spark, step, folder, rows):
    docs = spark.createDataFrame([(i, t, "s", "en", 0) for i, t in rows], "doc_id long, text string, source string, lang string, row long")
    out = step(spark, docs, folder)
    assert out.columns == docs.columns
    return Counter((r["doc_id"], r["text"]) for r in out.collect())


def test_equal_texts_leave_one_row(spark, folder):
    rows = [(1, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c"), (None, "a"), (3, None), (4, ""), (5, "d"), (5, "d")]
    assert kept(spark, stages.distinct_documents, folder, rows) == Counter([(1, "a"), (2, "b"), (None, "c"), (3, None), (5, "d")])


def test_near_duplicates_leave_one_row(spark, folder):
    other = " ".join(f"w{n}" for n in range(60))
    rows = [(7, GOOD), (7, other), (None, GOOD), (8, GOOD.upper()), (None, ""), (None, None)]
    found = kept(spark, stages.unlike_documents, folder, rows)
    assert found[7, GOOD] == found[7, other] == 1 and found.total() == 3


def test_leaks_go_by_row(spark, folder):
    leak = "He said: One two three, four five six seven eight nine ten!"
    rows = [(1, leak), (1, "clean"), (None, leak), (None, "clean"), (2, None)]
    assert kept(spark, stages.clean_documents, folder, rows) == Counter([(1, "clean"), (None, "clean"), (2, None)])


def test_poor_texts_go_by_row(spark, folder):
    taught = [(n, f"{GOOD} {n}" if n % 2 == 0 else f"{POOR} {n}") for n in range(100, 160)]
    found = kept(spark, stages.good_documents, folder, taught + [(1, GOOD), (1, POOR), (None, GOOD), (None, POOR)])
    assert found[1, GOOD] == found[None, GOOD] == 1 and not found[1, POOR] and not found[None, POOR]


def test_empty_table(spark, folder):
    for _, step in stages.STAGES[:-1]:
        assert kept(spark, step, folder, []) == Counter()


def test_few_dropped_rows_leave_the_texts_where_they_are(spark, capsys):
    docs = spark.range(5).selectExpr("CAST(id AS DECIMAL(38,0)) AS row", "struct(id AS doc_id, 'text' AS text) AS doc")
    dropped = spark.range(10_000_000).where("id % 5000000 = 3").selectExpr("CAST(id AS DECIMAL(38,0)) AS row")
    left = stages.without(docs, dropped)
    left.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 4]
