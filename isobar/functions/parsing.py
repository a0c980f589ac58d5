"""Parsing of ISD-Lite text lines and station file names into integers.

Every function returns a Column built from built-in Spark expressions, so
parsing stays inside whole-stage code generation.

Integer tokens follow the rules of a strict 32-bit decimal parse: an optional
sign, then one or more decimal digits of any script, nothing else, and a value
within the 32-bit range.  Spark's own cast only accepts ASCII digits, so other
decimal digits are first mapped to ASCII with one ``translate`` over a table
built from the Unicode database.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.schema import TOKEN_COLUMNS

# ASCII whitespace as Java's \s matches it; lines split on runs of these.
ASCII_WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
LEADING_WHITESPACE = "^[ \\t\\n\\x0B\\f\\r]"
SIGNED_ASCII_INTEGER_GROUP = "^([+-]?[0-9]+)\\z"
TOKENS_PER_LINE = len(TOKEN_COLUMNS)


def _non_ascii_decimal_digits() -> tuple[str, str]:
    """All non-ASCII characters of Unicode category Nd with their ASCII digit."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _non_ascii_decimal_digits()


def ascii_digits(col: Column) -> Column:
    """Map every decimal digit of any script to its ASCII digit."""
    return F.translate(col, UNICODE_DIGITS, ASCII_DIGITS)


def parse_int32(col: Column) -> Column:
    """Strictly parse a token as a signed 32-bit decimal integer; NULL if it is not one.

    The anchored pattern keeps only a whole-token match (anything else gives
    '', which does not cast), so the token is evaluated once, with no branch.
    """
    return F.regexp_extract(ascii_digits(col), SIGNED_ASCII_INTEGER_GROUP, 1).try_cast("int")


def base_name(path: Column) -> Column:
    """The text after the last '/' of a path or URI."""
    return F.substring_index(path, "/", -1)


def station_number(file_name: Column) -> Column:
    """Station number of a station file: its name up to the first '-', as an integer.

    '010010-99999-2016' gives 10010: leading zeros drop and the second id and
    year are ignored, so several files may share one station number.
    """
    return parse_int32(F.substring_index(file_name, "-", 1))


def station_from_path(path: Column) -> Column:
    """Station number of the file a path or URI names."""
    return station_number(base_name(path))


def line_tokens(value: Column) -> Column:
    """Split a line on runs of ASCII whitespace into at most 13 pieces.

    Trailing whitespace is trimmed first so it cannot form an empty last token;
    the thirteenth piece, if any, holds the ignored remainder of the line, so a
    long tail of extra tokens is never split.
    """
    return F.split(F.rtrim(value, F.lit(ASCII_WHITESPACE)), WHITESPACE_RUN, TOKENS_PER_LINE + 1)


def starts_with_whitespace(value: Column) -> Column:
    """True when a line starts with ASCII whitespace."""
    return value.rlike(LEADING_WHITESPACE)


def token_values(tokens: Column) -> list[Column]:
    """The twelve parsed integers of a token array, in observation-column order."""
    return [parse_int32(F.get(tokens, i)) for i in range(TOKENS_PER_LINE)]


def line_reject_reason(value: Column, tokens: Column, values: list[Column]) -> Column:
    """Why a line cannot be parsed ('leading_space', 'short_line', 'bad_token'), or NULL."""
    any_bad = F.lit(False)
    for v in values:
        any_bad = any_bad | v.isNull()
    return (
        F.when(starts_with_whitespace(value), F.lit("leading_space"))
        .when(F.size(tokens) < TOKENS_PER_LINE, F.lit("short_line"))
        .when(any_bad, F.lit("bad_token"))
    )
