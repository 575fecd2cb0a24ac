"""Cell-level behavior of the cleaning, folding, extraction and flagging functions.

All cell values here, including the deliberately dirty ones, are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from cleangate.functions import (
    clean_text,
    extract_digits,
    flag_invalid,
    flag_outside_domain,
    fold_accents,
    normalize_categorical,
    normalize_positive_int,
    normalize_text,
)

INVALID = ["N/A", "Unknown", "Error", "ERROR", "null", "NULL"]
GENDER = ["Female", "Male"]


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "case_id bigint, value string")
    rows = df.select("case_id", fn(F.col("value")).alias("out")).orderBy("case_id").collect()
    return [r["out"] for r in rows]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_clean_text(spark, ansi):
    values = ["  La   Paz ", "La\t\nPaz", "La\x0bPaz", "\tLima\t", " Lima", None, "", "a\r\n\x0c b"]
    assert _apply(spark, clean_text, values) == [
        "La Paz", "La Paz", "La Paz", " Lima ", " Lima", None, "", "a b",
    ]


def test_clean_text_leaves_no_double_ascii_whitespace(spark):
    values = [" \t x \n\n y \x0b\x0c z \r ", "\t\t", "  "]
    out = _apply(spark, clean_text, values)
    for v in out:
        for a, b in zip(v, v[1:]):
            assert not (a in " \t\n\x0b\x0c\r" and b in " \t\n\x0b\x0c\r")


def test_fold_accents(spark):
    values = ["Ávila Bogotá", "Muñoz", "über", "é", "ÁÉÍÓÚáéíóú", None]
    assert _apply(spark, fold_accents, values) == [
        "Avila Bogota", "Muñoz", "über", "é", "AEIOUaeiou", None,
    ]


def test_extract_digits(spark):
    values = ["a0-1.2", "abc", None, "002", "2,016", "３１", "٣١", "FY 2016"]
    assert _apply(spark, extract_digits, values) == ["012", "", None, "002", "2016", "", "", "2016"]


def test_flag_invalid(spark):
    fn = lambda c: flag_invalid(c, INVALID)
    values = [None, "", "Unknown", " ", " N/A", "unknown", "NA", "ERROR"]
    assert _apply(spark, fn, values) == ["ERROR", "ERROR", "ERROR", " ", " N/A", "unknown", "NA", "ERROR"]


def test_flag_invalid_without_tokens(spark):
    assert _apply(spark, flag_invalid, [None, "", "N/A"]) == ["ERROR", "ERROR", "N/A"]


def test_flag_outside_domain(spark):
    fn = lambda c: flag_outside_domain(c, GENDER)
    values = [None, " Male", "male", "Male", "Female"]
    assert _apply(spark, fn, values) == ["ERROR", "ERROR", "ERROR", "Male", "Female"]
    assert _apply(spark, lambda c: flag_outside_domain(c, []), ["Male"]) == ["ERROR"]


def test_normalize_text(spark, ansi):
    fn = lambda c: normalize_text(c, INVALID, fold=True)
    values = [" San  José ", None, "   ", " N/A ", "núll", "NA", "N/A\t", "\tLima"]
    assert _apply(spark, fn, values) == ["San Jose", "ERROR", "ERROR", "ERROR", "ERROR", "NA", "N/A ", " Lima"]


def test_normalize_categorical(spark, ansi):
    fn = lambda c: normalize_categorical(c, GENDER, INVALID)
    values = [" Male ", None, "male", "Mále", "Male\t", "Mále", ""]
    assert _apply(spark, fn, values) == ["Male", "ERROR", "ERROR", "ERROR", "ERROR", "ERROR", "ERROR"]


def test_normalize_categorical_folding_and_token_overlap(spark):
    folded = lambda c: normalize_categorical(c, GENDER, INVALID, fold=True)
    assert _apply(spark, folded, ["Mále"]) == ["Male"]
    # A value that is both allowed and an invalid token is flagged.
    overlap = lambda c: normalize_categorical(c, ["NULL", "x"], INVALID)
    assert _apply(spark, overlap, ["NULL", "x"]) == ["ERROR", "x"]


def test_normalize_positive_int(spark, ansi):
    fn = lambda c: normalize_positive_int(c, INVALID)
    values = [
        " 007 ", "-7", "7 years", "3.5", "0", "000", None, "", "abc", "N/A", "ERROR",
        "2147483647", "2147483648", "99999999999999999999", "FY 2016", "3e1", "00000000000000000042",
    ]
    assert _apply(spark, fn, values) == [
        "7", "7", "7", "35", "0", "0", "ERROR", "ERROR", "ERROR", "ERROR", "ERROR",
        "2147483647", "ERROR", "ERROR", "2016", "31", "42",
    ]


def test_normalizers_never_return_null(spark):
    values = [None, "", " ", "\t", "x", "NULL"]
    for fn in (
        lambda c: normalize_text(c, INVALID),
        lambda c: normalize_categorical(c, GENDER, INVALID),
        lambda c: normalize_positive_int(c, INVALID),
    ):
        assert None not in _apply(spark, fn, values)
