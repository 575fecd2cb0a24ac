"""Cell-level building blocks.

Every function takes and returns a ``Column`` built only from
``pyspark.sql.functions``, so the expressions stay inside whole-stage code
generation and never call into Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten precomposed acute vowels that folding maps, and their plain forms.
ACUTE_VOWELS = "áéíóúÁÉÍÓÚ"
PLAIN_VOWELS = "aeiouAEIOU"

# One run of ASCII whitespace: U+0009 to U+000D and U+0020.
ASCII_WHITESPACE_RUN = "[\\t\\n\\x0B\\f\\r ]+"

# The in-band value written in place of an unusable cell.
DEFAULT_SENTINEL = "ERROR"


def _as_string(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def clean_text(c: Column | str) -> Column:
    """Remove edge U+0020, then turn each ASCII whitespace run into one space.

    Trimming happens first, so an edge tab survives as an edge space and the
    function is not idempotent.  NULL stays NULL; other characters (no-break
    space, zero-width space, accents, case) are kept.
    """
    return F.regexp_replace(F.trim(_as_string(c)), ASCII_WHITESPACE_RUN, " ")


def fold_accents(c: Column | str) -> Column:
    """Map exactly the ten acute vowels to plain vowels; nothing else changes."""
    return F.translate(_as_string(c), ACUTE_VOWELS, PLAIN_VOWELS)


def extract_digits(c: Column | str) -> Column:
    """Delete every character except ASCII 0-9, without trimming first.

    A value without digits gives the empty string and NULL stays NULL.
    Signs, decimal points, separators and non-ASCII digits are lost.
    """
    return F.regexp_replace(_as_string(c), "[^0-9]", "")


def _literal_list(values: Iterable[str] | None) -> list[str]:
    return [v for v in (values or []) if v is not None]


def flag_invalid(
    c: Column | str,
    invalid_tokens: Iterable[str] | None = None,
    sentinel: str = DEFAULT_SENTINEL,
) -> Column:
    """Replace NULL, the empty string and listed tokens with ``sentinel``.

    Tokens match whole values, case- and space-sensitively; no cleaning.
    """
    v = _as_string(c)
    tokens = [""] + _literal_list(invalid_tokens)
    return F.when(v.isNull() | v.isin(tokens), F.lit(sentinel)).otherwise(v)


def flag_outside_domain(
    c: Column | str,
    allowed_values: Iterable[str],
    sentinel: str = DEFAULT_SENTINEL,
) -> Column:
    """Keep a value only if it equals an allowed value exactly; else ``sentinel``.

    NULL is outside every domain and an empty domain flags everything.
    """
    v = _as_string(c)
    allowed = _literal_list(allowed_values)
    if not allowed:
        return F.lit(sentinel)
    return F.when(v.isin(allowed), v).otherwise(F.lit(sentinel))


def is_null_like(c: Column | str, null_like_tokens: Iterable[str]) -> Column:
    """True when the value is NULL or exactly one of the null-like tokens."""
    v = _as_string(c)
    tokens = _literal_list(null_like_tokens)
    if not tokens:
        return v.isNull()
    return v.isNull() | v.isin(tokens)
