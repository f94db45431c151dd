"""Aggregate listings by feedback email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from weekboard.functions.cells import REJECT_REASONS
from weekboard.functions.classify import feedback_email
from weekboard.operators.listings import get_all_listings
from weekboard.scratch import staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules


def _filter_with_feedback_email(listings: DataFrame) -> DataFrame:
    """Add ``feedback_email`` and keep the listings that have one.

    Predicate pushdown would duplicate the email extraction; the explode ensures it runs once per listing.
    """
    email = explode(array(feedback_email(col("contact"))))
    return listings.withColumn("feedback_email", email).filter(
        col("feedback_email").isNotNull()
    )


def summarise_rejections(
    rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return counts, the most common reject reason and an example of it for each address with a rejection.

    Listings are pre-aggregated by address and sheet, so a frequent address is spread over many tasks.
    """
    listings = _filter_with_feedback_email(
        get_all_listings(rows, "contact", "reject_reason", rules=rules)
    )
    reason_conditions = {
        reason: col("reject_reason") == reason for reason in REJECT_REASONS
    }
    per_sheet = listings.groupBy("feedback_email", "sheet_id").agg(
        count("*").alias("listing_count"),
        count("reject_reason").alias("rejected_count"),
        *(
            count_if(condition).alias(reason)
            for reason, condition in reason_conditions.items()
        ),
        *(
            F.min(when(condition, col("row_idx"))).alias(f"{reason}_row")
            for reason, condition in reason_conditions.items()
        ),
    )
    reason_candidates = (
        struct(
            (-F.sum(reason)).alias("rank"),
            lit(reason).alias("reason"),
            F.min(
                when(
                    col(reason) > 0,
                    struct("sheet_id", col(f"{reason}_row").alias("row")),
                )
            ).alias("example"),
        )
        for reason in REJECT_REASONS
    )
    per_address = per_sheet.groupBy("feedback_email").agg(
        F.sum("listing_count").alias("listing_count"),
        F.sum("rejected_count").alias("rejected_count"),
        count_if(col("rejected_count") > 0).alias("sheet_count"),
        least(*reason_candidates).alias("top"),
    )
    return per_address.filter(col("sheet_count") > 0).select(
        *per_address.columns[:-1],
        col("top.reason").alias("top_reason"),
        col("top.example.sheet_id").alias("example_sheet_id"),
        col("top.example.row").alias("example_row_idx"),
    )


def find_frequent_addresses(
    rows: DataFrame, one_in: int, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the addresses that appear on at least ``1 / one_in`` of the listings that have an address.

    Counts are partially aggregated before the shuffle, so exact counts cost little more than a sketch.
    """
    listings = _filter_with_feedback_email(
        get_all_listings(rows, "contact", rules=rules)
    )
    counts = staged(
        listings.groupBy("feedback_email").agg(count("*").alias("estimated_count"))
    )
    with_total = counts.withColumn(
        "total_count", counts.select(F.sum("estimated_count")).scalar()
    )
    return with_total.filter(col("estimated_count") * one_in >= col("total_count"))
