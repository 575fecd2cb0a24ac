"""Column expressions: cleaning, folding, digit extraction and flagging."""

from cleangate.functions.text import (
    ACUTE_VOWELS,
    PLAIN_VOWELS,
    ASCII_WHITESPACE_RUN,
    DEFAULT_SENTINEL,
    clean_text,
    extract_digits,
    flag_invalid,
    flag_outside_domain,
    fold_accents,
    is_null_like,
)
from cleangate.functions.normalize import (
    normalize_categorical,
    normalize_positive_int,
    normalize_text,
)

__all__ = [
    "ACUTE_VOWELS",
    "PLAIN_VOWELS",
    "ASCII_WHITESPACE_RUN",
    "DEFAULT_SENTINEL",
    "clean_text",
    "extract_digits",
    "flag_invalid",
    "flag_outside_domain",
    "fold_accents",
    "is_null_like",
    "normalize_categorical",
    "normalize_positive_int",
    "normalize_text",
]
