"""Summaries of a snapshot's ``grid`` and ``row_count``, computed per row without a shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    concat_ws,
    lit,
    sha2,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from weekboard.functions.cells import (
    CELL_NAMES,
    make_cell_lookup,
    is_accepted,
    is_listing_row,
    reject_reason,
)
from weekboard.functions.text import or_empty
from weekboard.settings import ScheduleRules

ACCEPTED = "accepted"


def grid_row_count() -> Column:
    """Return ``row_count``, falling back to the length of the grid."""
    return coalesce("row_count", array_size("grid"))


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest of an array of cells or rows, to avoid storing passwords."""
    return unhex(sha2(to_json(value), 256))


def _filter_listings(rules: ScheduleRules) -> Column:
    return F.filter(
        "grid", lambda _, index: is_listing_row(index, grid_row_count(), rules)
    )


@cache
def _filter_accepted_listings(rules: ScheduleRules) -> Column:
    return F.filter(
        _filter_listings(rules), lambda row: is_accepted(rules, make_cell_lookup(row))
    )


def count_accepted_listings(rules: ScheduleRules) -> Column:
    """Count the accepted listings. Returns null for a null grid."""
    return array_size(_filter_accepted_listings(rules)).cast("long")


@cache
def content_digest(rules: ScheduleRules) -> Column:
    """Hash the accepted listings' cells in order, ignoring row numbers. Returns null for a null grid."""
    return digest(
        transform(
            _filter_accepted_listings(rules),
            lambda row: array(*map(make_cell_lookup(row), CELL_NAMES)),
        )
    )


def positional_hashes(*values: Column | str) -> list[Column]:
    """Return two 64-bit hashes of an element and its position in a list.

    XORing them across elements gives an order-sensitive fingerprint that can be aggregated in any order.
    """
    return [xxhash64(lit(seed), *values) for seed in (1, 2)]


def format_fingerprint(hashes: Iterable[Column | str]) -> Column:
    """Format aggregated ``positional_hashes`` as a hex string. Null hashes represent an empty list."""
    return concat_ws("-", *(F.hex(coalesce(hash_col, lit(0))) for hash_col in hashes))


def hash_cells(cells: Iterable[Column]) -> Column:
    """Hash the cells, treating nulls as empty strings to preserve their positions."""
    return xxhash64(*map(or_empty, cells))


@cache
def content_fingerprint(rules: ScheduleRules) -> Column:
    """Fingerprint a grid's accepted listings, comparably to a fingerprint aggregated from sheet rows."""

    def merge(acc: Column, listing_hash: Column) -> Column:
        """Add one listing to the accumulator, an array of the count and the two XORed hashes."""
        position = acc[0] + 1
        first_hash, second_hash = positional_hashes(position, listing_hash)
        return array(
            position, acc[1].bitwiseXOR(first_hash), acc[2].bitwiseXOR(second_hash)
        )

    hashes = transform(
        _filter_accepted_listings(rules),
        lambda row: hash_cells(map(make_cell_lookup(row), CELL_NAMES)),
    )
    initial_value = lit([0, 0, 0]).cast("array<long>")
    return aggregate(
        coalesce(hashes, array()),
        initial_value,
        merge,
        lambda acc: format_fingerprint([acc[1], acc[2]]),
    )


@cache
def listing_outcomes(rules: ScheduleRules) -> Column:
    """Return an array with each listing's reject reason, or ``ACCEPTED``."""
    return transform(
        _filter_listings(rules),
        lambda row: reject_reason(rules, make_cell_lookup(row)).otherwise(ACCEPTED),
    )
