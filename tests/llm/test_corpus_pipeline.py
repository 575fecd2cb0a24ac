"""The whole pipeline over made-up documents, each of which meets one stage."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

corpus_pipeline = pytest.importorskip("corpus_pipeline")

BENCHMARK = " ".join(f"question{i}" for i in range(20))


def prose(seed, lines=6):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
    return "\n".join(" ".join(word() for _ in range(12)) for _ in range(lines))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    shared = "This very line stands in two documents and must be kept only once."
    texts = {
        1: prose(1),
        2: prose(2) + "\n" + shared,
        3: prose(3) + "\n" + shared,
        4: prose(1).replace("\n", " "),  # a copy of 1 without its lines
        5: prose(5, 2) + "\n" + BENCHMARK,
        6: "too short",
        7: "spam eggs ham toast " * 30,  # repeats itself
        8: None,
    }
    rows = [(i, text, "en", f"source {i}", len(text or ""), i / 2, f"own {i}") for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, n_lines string"
    for name, table in {
        "documents": spark.createDataFrame(rows, schema),
        "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string"),
    }.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder), texts, shared


def test_each_stage_takes_what_it_should(spark, tables):
    folder, texts, shared = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before, docs = docs, stage(spark, docs, folder)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns
            rows = {r.doc_id: r for r in docs.collect()}
            assert all((r.score, r.n_lines, r.source) == (i / 2, f"own {i}", f"source {i}") for i, r in rows.items())
            left.append(sorted(rows))
    assert left[0] == [1, 2, 3, 4, 5]
    assert left[2][0] == 1 and 4 not in left[2]
    assert left[3] == [1, 2, 3]


def test_the_result_is_encoded_text(spark, tables):
    folder, texts, shared = tables
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(result) == [1, 2, 3]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert result[2].token_ids == encode(texts[2])
    assert result[3].token_ids == encode(texts[3].removesuffix(shared))
