"""Runs of repeated words against a plain search over all periods."""

import random

from cleangate.llm.periodic_runs import collapse, collapse_runs, find_runs, mark_runs, run_report


def plain_runs(words):
    """Every maximal stretch for every period, shorter periods first."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(24, 3 * period):
                if not any((s, n) == (start, length) and period % p == 0 for s, n, p in found):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_random_words_match_a_plain_search():
    source = random.Random(5)
    for _ in range(1500):
        alphabet, words = source.choice([1, 2, 2, 3, 5]), []
        while len(words) < source.randint(0, 150):
            unit = [source.randrange(alphabet) for _ in range(source.randint(1, 12))]
            words += unit * source.randint(1, 9)
            if source.random() < 0.3:
                del words[-source.randint(1, 5) :]
        assert find_runs(words) == plain_runs(words), words


def test_lengths_at_the_limits():
    assert find_runs(["a"] * 23) == []
    assert find_runs(["a"] * 24) == [(0, 24, 1)]
    unit = list("abcdefghijk")
    assert find_runs(["x", *unit * 3, "x"]) == [(1, 33, 11)]
    assert find_runs((unit * 3)[:-1]) == []


def test_long_texts_that_only_repeat():
    unit = [f"w{i}" for i in range(27)]
    assert find_runs(unit * 4000) == [(0, 108_000, 27)]
    assert collapse(unit * 4000, [(0, 108_000, 27)]) == unit


def test_repeated_lines_far_apart_are_no_runs():
    line = [f"w{i}" for i in range(40)]
    words = [word for i in range(500) for word in (*line, f"end{i}")]
    assert find_runs(words) == []


def test_texts_keep_their_columns_and_white_space(spark):
    looped = "start " + "spam eggs " * 15 + "end"
    rows = [(1, looped, "a"), (1, looped, "a"), (2, "two\n\nlines", "b"), (3, None, None), (None, "", "c"), (4, "é " * 30, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    out = {(r.doc_id, r.text, r.runs) for r in collapse_runs(docs).collect()}
    assert out == {(1, "start spam eggs end", "a"), (2, "two\n\nlines", "b"), (3, None, None), (None, "", "c"), (4, "é", "d")}
    assert collapse_runs(docs).count() == 6
    assert collapse_runs(docs).columns == docs.columns
    found = {r.doc_id: r.periodic_runs for r in mark_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 30, 2)]
    assert found[3].n_words == 0 and found[3].runs == []


def test_the_report_names_the_run_with_most_repeats(spark):
    text = "a b c " * 10 + "x " + "y " * 24 + "z " + "q " * 24
    docs = spark.createDataFrame([(7, text), (8, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert (rows[7].n_runs, rows[7].start, rows[7].length, rows[7].period) == (3, 31, 24, 1)
    assert rows[7].exponent_milli == 24_000
    assert (rows[8].n_runs, rows[8].start, rows[8].exponent_milli) == (0, None, None)
    assert run_report(docs.limit(0)).collect() == []
