"""Discover meeting formats, such as reading, speaker or meditation, from titles and notes.

Titles typically start with a location or host and end with the format, as in "Harbour Book Circle".
A word or collocation therefore counts as a format name if it ends most of the titles that contain it,
and each listing is clustered by the last format name it mentions. The model is a table of counts with
one row per name, so it needs neither a preset number of clusters nor a minimum word frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    unhex,
    when,
    zeroifnull,
)

from weekboard.functions.classify import MEN_WORDS, WOMEN_WORDS
from weekboard.functions.recurrence import WEEKDAYS
from weekboard.functions.text import or_empty
from weekboard.operators.joins import join_skewed
from weekboard.operators.listings import LISTING_KEY, get_accepted_listings
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.tables import read_table

# Audience, schedule and filler words, which can't be format names.
_FORMAT_STOP_WORDS = (
    *WOMEN_WORDS,
    *MEN_WORDS,
    *WEEKDAYS,
    *"women's men's ladies guys sisters brothers mums dads mujeres hombres".split(),
    *"open closed only mixed everyone all young people seniors parents meeting".split(),
    *"aa an and at de for in of on the to with".split(),
)
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]++(?:['-]\p{L}++)*+"
_MAX_NAME_WORDS = 2


def _extract_terms(text: Column) -> Column:
    normalized = translate(
        regexp_replace(lower(or_empty(text)), "<[^<>]*+>", " "), "’", "'"
    )
    tokens = regexp_extract_all(normalized, lit(_WORD_PATTERN), lit(0))
    return F.filter(tokens, lambda word: ~word.isin(*_FORMAT_STOP_WORDS))


def _extract_mentions(texts_df: DataFrame) -> DataFrame:
    """Return one row per distinct text and term: its last mention in the title, falling back to the notes.

    ``is_ending`` flags the last term of a title, or of a short note used in place of a missing title.
    """

    def build_mentions(terms: Column, in_title: bool, is_heading: Column) -> Column:
        def build_mention(term: Column, position: Column) -> Column:
            return struct(
                lit(in_title).alias("in_title"),
                position.alias("place"),
                term.alias("term"),
                coalesce(get(terms, position - 1), lit("")).alias("before"),
                (is_heading & (position == size(terms) - 1)).alias("is_ending"),
            )

        return transform(terms, build_mention)

    title = col("title_terms")
    notes = col("note_terms")
    is_fallback = (size(title) == 0) & (size(notes) <= _MAX_NAME_WORDS)
    mention = explode(
        concat(
            build_mentions(title, True, lit(True)),
            build_mentions(notes, False, is_fallback),
        )
    )
    by_term = texts_df.select("text_id", "count", mention.alias("use")).groupBy(
        "text_id", "count", "use.term"
    )
    return by_term.agg(F.max("use").alias("use")).select("text_id", "count", "use.*")


def _find_collocations(mentions_df: DataFrame) -> DataFrame:
    """Return the bigrams (``before``, ``term``) that account for most title mentions of their rarer word.

    A rare place name followed by a format would also pass that test. So unless the more common word also
    occurs mostly in the bigram, the bigram must be more frequent than expected by chance, and more
    frequent than its last word is as a standalone title.
    """
    title_mentions_df = mentions_df.filter("in_title")
    bigram_count = col("together")
    standalone_count = F.sum(when(col("is_ending") & (col("place") == 0), col("count")))
    unigrams_df = title_mentions_df.groupBy("term").agg(
        F.sum("count"), zeroifnull(standalone_count)
    )
    bigrams_df = title_mentions_df.groupBy("before", "term").agg(
        F.sum("count").alias("together")
    )
    for key in ("before", "term"):
        bigrams_df = join_skewed(
            bigrams_df, unigrams_df.toDF(key, f"{key}_titles", f"{key}_alone"), [key]
        )
    title_count = title_mentions_df.filter("is_ending").select(F.sum("count")).scalar()
    is_significant = (
        F.pow(col("term_titles") / title_count, bigram_count - 1) * title_count < 1
    )
    min_count, max_count = (
        func("before_titles", "term_titles") for func in (least, greatest)
    )
    word_count = when(
        is_significant & (bigram_count > col("term_alone")), min_count
    ).otherwise(max_count)
    return bigrams_df.filter(2 * bigram_count > word_count).select("before", "term")


def _select_format_names(candidates_df: DataFrame) -> DataFrame:
    """Return the candidate names that end most of the titles containing them.

    A name found in no title qualifies if most of its mentions end a note used as a fallback title.
    """

    def compute_ending_ratio(counts: Column) -> Column:
        return F.sum(when(col("is_ending"), counts).otherwise(0)) / F.sum(counts)

    count = col("count")
    ratio = coalesce(
        compute_ending_ratio(when(col("in_title"), count)), compute_ending_ratio(count)
    )
    return (
        candidates_df.groupBy("format_name")
        .agg(ratio.alias("share"))
        .filter("share > 0.5")
        .drop("share")
    )


def assign_formats(listings_df: DataFrame) -> DataFrame:
    """Assign each listing a ``format_name`` from its ``title`` and ``notes``, or null if neither has one.

    Listings with identical terms are deduplicated and weighted by their count. The title takes
    precedence over the notes, and recurring in notes is not enough to make a phrase a format.
    """
    term_cols = {
        "title_terms": _extract_terms(col("title")),
        "note_terms": _extract_terms(col("notes")),
    }
    text_id = unhex(md5(to_json(array(*term_cols))))
    tokenized_df = staged(
        listings_df.withColumns(term_cols).withColumn("text_id", text_id).drop("notes")
    )
    mentions_df = staged(
        _extract_mentions(tokenized_df.groupBy("text_id", *term_cols).count())
    )
    phrases_df = _find_collocations(mentions_df).withColumn(
        "phrase", concat_ws(" ", "before", "term")
    )
    candidates_df = join_skewed(mentions_df, phrases_df, ["before", "term"], "left")
    candidates_df = staged(
        candidates_df.withColumn("format_name", coalesce("phrase", "term"))
    )
    last_format = max_by("format_name", struct("in_title", "place")).alias(
        "format_name"
    )
    text_formats_df = (
        join_skewed(candidates_df, _select_format_names(candidates_df), ["format_name"])
        .groupBy("text_id")
        .agg(last_format)
    )
    return join_skewed(tokenized_df, text_formats_df, ["text_id"], "left").drop(
        "text_id", *term_cols
    )


def meeting_format_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Discover meeting formats from titles and notes, to offer as filters on the sites.

    Writes and returns ``listing_formats``, each accepted listing with its format. Also writes ``formats``,
    with each format's listing and sheet counts and its shortest title as the display ``label``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    listings_df = get_accepted_listings(
        read_table(spark, input_dir, "sheet_rows"), "title", "notes", rules=rules
    )
    assigned_df = OverwriteTable(spark, output_path, "listing_formats").replace(
        assign_formats(listings_df)
    )
    is_named_in_title = lower("title").contains(substring_index("format_name", " ", -1))
    shortest_title = F.min(when(is_named_in_title, struct(length("title"), "title")))[
        "title"
    ]
    formats_df = (
        assigned_df.dropna(subset="format_name")
        .groupBy("format_name")
        .agg(
            coalesce(shortest_title, "format_name").alias("label"),
            F.count("*").alias("listing_count"),
            count_distinct("sheet_id").alias("sheet_count"),
        )
    )
    OverwriteTable(spark, output_path, "formats").replace(formats_df)
    return assigned_df.select(*LISTING_KEY, "title", "format_name")
