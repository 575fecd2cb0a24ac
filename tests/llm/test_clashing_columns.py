"""Columns of the caller that are named like helper columns come back unchanged."""

import pytest

from cleangate.llm import quality, substring_dedup, suffix_dedup

NAMES = ["doc", "spans", "score", "kept", "n_lines", "n_words", "found", "first", "key", "_others"]
LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
UNIQUE = " ".join(f"word{i}" for i in range(40))


@pytest.fixture()
def docs(spark):
    rows = [(i, text, *(f"{name} {i}" for name in NAMES)) for i, text in enumerate([LONG + "a", LONG + "b", UNIQUE, None])]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in NAMES))


@pytest.mark.parametrize(
    "remove,added",
    [
        (suffix_dedup.remove_repeated_bytes, {"kept", "n_bytes", "n_removed", "n_spans"}),
        (substring_dedup.remove_earlier_passages, {"kept", "n_words", "n_removed"}),
    ],
)
def test_dedup_keeps_other_columns(docs, remove, added):
    rows = {r.doc_id: r for r in remove(docs).collect()}
    assert rows[1].n_removed > 0 and rows[2].n_removed == 0
    for i, row in rows.items():
        assert {n: row[n] for n in NAMES if n not in added} == {n: f"{n} {i}" for n in NAMES if n not in added}


def test_quality_keeps_all_columns(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [tuple(r) for r in docs.where("doc_id = 2").collect()]
