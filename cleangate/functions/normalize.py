"""Per-column normalizers: clean, optionally fold, then flag.

Each normalizer returns a string ``Column`` that is never NULL: either a
cleaned value or the sentinel.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cleangate.functions.text import (
    DEFAULT_SENTINEL,
    _as_string,
    _literal_list,
    clean_text,
    extract_digits,
    fold_accents,
)

# Largest value a 32-bit signed integer holds; bigger numbers are unusable.
INT32_MAX = 2147483647


def normalize_text(
    c: Column | str,
    invalid_tokens: Iterable[str] | None = None,
    sentinel: str = DEFAULT_SENTINEL,
    fold: bool = False,
) -> Column:
    """Clean, optionally fold accents, then flag NULL, empty and listed tokens.

    Folding happens before the token test, so ``"núll"`` matches ``"null"``.
    """
    v = clean_text(c)
    if fold:
        v = fold_accents(v)
    tokens = [""] + _literal_list(invalid_tokens)
    return F.when(v.isNull() | v.isin(tokens), F.lit(sentinel)).otherwise(v)


def normalize_categorical(
    c: Column | str,
    allowed_values: Iterable[str],
    invalid_tokens: Iterable[str] | None = None,
    sentinel: str = DEFAULT_SENTINEL,
    fold: bool = False,
) -> Column:
    """Clean, optionally fold, then keep only allowed values that are not tokens.

    The membership test is a single ``isin`` on the allowed values minus the
    invalid tokens and the empty string, so the cleaned expression appears
    only twice in the plan.
    """
    v = clean_text(c)
    if fold:
        v = fold_accents(v)
    banned = set(_literal_list(invalid_tokens)) | {""}
    usable = [a for a in _literal_list(allowed_values) if a not in banned]
    if not usable:
        return F.lit(sentinel)
    return F.when(v.isin(usable), v).otherwise(F.lit(sentinel))


def positive_int_digits(
    c: Column | str, invalid_tokens: Iterable[str] | None = None
) -> Column:
    """The ASCII digits of a trimmed value, or NULL when the value is unusable.

    Unusable means NULL, empty, an invalid token or without any ASCII digit.
    """
    r = F.trim(_as_string(c))
    tokens = [""] + _literal_list(invalid_tokens)
    digits = extract_digits(r)
    return F.when(r.isNull() | r.isin(tokens) | (digits == ""), F.lit(None)).otherwise(
        digits
    )


def normalize_positive_int(
    c: Column | str,
    invalid_tokens: Iterable[str] | None = None,
    sentinel: str = DEFAULT_SENTINEL,
) -> Column:
    """Keep the ASCII digits as a canonical decimal string, else the sentinel.

    ``"FY 2016"`` gives ``"2016"``, ``"-31"`` gives ``"31"``, ``"002"``
    gives ``"2"``.  A number above 2147483647 gives the sentinel instead of
    failing the job.
    """
    as_int = positive_int_digits(c, invalid_tokens).try_cast("int")
    return F.coalesce(as_int.cast("string"), F.lit(sentinel))
