"""String helpers for manually entered cells and file names."""

from __future__ import annotations

import json
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    left,
    length,
    lit,
    parse_json,
    regexp_replace,
    translate,
    when,
)

# Whitespace: U+0009 to U+000D, Unicode separators (category Z) and the byte order mark.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)
WHITESPACE_PATTERN = r"[\t-\r\p{Z}\x{FEFF}]"
NON_LINE_BREAK_PATTERN = r"[^\n\r\x{2028}\x{2029}]"


def map_literal(entries: Mapping[str, object], value_type: str) -> Column:
    """Build a map column from a single literal, which is cheaper to plan than one literal per entry."""
    return parse_json(lit(json.dumps(entries))).cast(f"map<string, {value_type}>")


def trim_whitespace(text: Column) -> Column:
    """Trim ``WHITESPACE_CHARS`` from both ends. Spark's ``trim`` only removes U+0020."""
    return btrim(text, lit(WHITESPACE_CHARS))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the text contains a regex match. Null input gives false rather than null."""
    return coalesce(text.rlike(pattern), lit(False))


def extract_digits(text: Column) -> Column:
    """Remove all characters except the digits 0 to 9."""
    return regexp_replace(text, "[^0-9]+", "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_suffix(name: Column, suffix: str) -> Column:
    """Remove the suffix from the name, assuming it is present."""
    return left(name, length(name) - len(suffix))
