"""Columns of the corpus jobs, compared with plain versions on small tables."""

import hashlib

import pytest

from hotgrid.llm import jobs

DOCS = [(1, "a shared line\nown é\n"), (2, " A SHARED line\t\nrest\na shared line"), (3, None), (4, "")]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame(DOCS, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, "own line"), (8, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_lines(spark, folder):
    got = sorted(tuple(r) for r in jobs.repeated_lines(spark, folder).collect())
    assert got == [(1, 3, 0, sha(DOCS[0][1])), (2, 3, 2, sha("rest")), (3, 1, 0, sha("")), (4, 1, 0, sha(""))]


def test_ranked_documents(spark, folder):
    got = [tuple(r) for r in jobs.ranked_documents(spark, folder).collect()]
    assert sorted(r[:3] for r in got) == [(7, 1, 1), (7, 2, 2)] and got[0][3] != got[1][3]


def test_conversation_repairs(spark):
    # turns made up for the test
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 2, "user", " ")], "conv_id long, turn long, role string, text string")
    got = sorted(tuple(r) for r in jobs.conversation_repairs(turns, spark.createDataFrame([(2,)], "conv_id long")).collect())
    assert got == [(1, 1, 1, 0, 0, 1, 5, "KDI", sha("user:Hi.\nassistant:")), (2, 0, 0, 0, 0, 0, 0, "", sha(""))]
