"""Test the models against held-out labels."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from tests.support import (
    write_input_tables,
    data_dir,
    frame,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
)
from weekboard.functions.cells import CELL_NAMES
from weekboard.learning import audience, column_roles
from weekboard.learning.activity import forecast_saves, forecast_sheet_activity
from weekboard.learning.classifier import TokenClassifier
from weekboard.learning.formats import meeting_format_clusters
from weekboard.settings import DEFAULT_CUTOFF
from weekboard.sinks.tables import OverwriteTable


def test_audience_model_beats_keyword_baseline_and_can_be_reloaded(spark, tmp_path):
    held_out_df = audience.learn_audience(
        spark, data_dir("sf0.1"), str(tmp_path)
    ).dropna()
    predictions = collect_sorted_rows(
        held_out_df, "audience", "rule_gender", "predicted"
    )
    accuracy = mean(label == predicted for label, _, predicted in predictions)
    assert accuracy > max(
        0.95, mean(label == baseline for label, baseline, _ in predictions)
    )

    expected = [
        ("", "ALL"),
        ("Fundamentals", "ALL"),
        ("Ladies Discussion", "WOMEN_ONLY"),
        (None, "ALL"),
    ]
    titles_df = spark.createDataFrame(
        [(title,) for title, _ in expected], "title STRING"
    )
    model = TokenClassifier.load(spark, str(tmp_path), audience.MODEL_NAME)
    scored_df = audience.predict_audience(model, titles_df)
    assert collect_sorted_rows(scored_df, "title", "predicted") == expected
    assert all(
        0 <= confidence <= 1
        for (confidence,) in collect_sorted_rows(scored_df, "confidence")
    )


def test_training_excludes_reviews_from_cutoff_onwards(spark, tmp_path):
    reviews = [
        (review_id, "Ladies", "WOMEN_ONLY", DEFAULT_CUTOFF) for review_id in range(3)
    ]
    reviews.append((9, "Ladies", "undecided", DEFAULT_CUTOFF - timedelta(1)))
    predictions_df = audience.learn_audience(
        spark, write_input_tables(tmp_path, title_reviews=reviews)
    )
    assert collect_sorted_rows(predictions_df, "predicted") == [("ALL",)] * 3


def test_predicts_column_roles_with_reversed_column_order(spark, tmp_path):
    columns_df = column_roles.learn_column_roles(
        spark, data_dir("sf0.01"), str(tmp_path)
    )
    populated_columns = collect_sorted_rows(
        columns_df.filter("col_idx < 8 AND value_count >= 5"), "col_idx", "role"
    )
    assert (
        mean(role == CELL_NAMES[col_idx] for col_idx, role in populated_columns) > 0.95
    )

    # These connection details are fake.
    row = ["Friday", "6:15 PM", "Valley Book Circle", "012 3456 7890", "424242"]
    row += ["https://meet.example.net/abc", "sam@valley.example", "Cameras optional."]
    cells = [
        ("new", 3, 9, col_idx, value) for col_idx, value in enumerate(reversed(row))
    ]
    cells += [("new", 0, 9, 0, "Monday"), ("new", 4, 9, 1, ""), ("new", 4, 9, 8, None)]
    model = TokenClassifier.load(spark, str(tmp_path), column_roles.MODEL_NAME)
    roles_df = column_roles.predict_roles(model, frame(spark, "sheet_cells", cells * 2))
    expected = [(col_idx, 1, role) for col_idx, role in enumerate(reversed(CELL_NAMES))]
    assert collect_sorted_rows(roles_df, "col_idx", "value_count", "role") == expected


def test_forecast_ranks_active_sheets_first_without_data_leakage(spark):
    rng, snapshots = random.Random(6), []
    for sheet_idx in range(600):
        for _ in range(rng.choice([1, 2, 12])):
            saved_at = DEFAULT_CUTOFF + timedelta(hours=rng.uniform(-264, 72))
            received_at = saved_at + timedelta(hours=rng.choice([0, 0, 0, 30]))
            snapshots.append(
                (len(snapshots), f"s{sheet_idx}", saved_at, received_at, None, None)
            )

    def run_forecast(rows: list[tuple]) -> list[tuple]:
        return collect_sorted_rows(
            forecast_saves(
                frame(spark, "sheet_snapshots", rows), DEFAULT_CUTOFF, timedelta(3)
            )
        )

    forecasts = run_forecast(snapshots * 2)
    pos_scores, neg_scores = (
        [p for *_, p, outcome in forecasts if outcome == label]
        for label in (True, False)
    )
    assert mean(pos > neg for pos in pos_scores for neg in neg_scores) > 0.75
    assert abs(mean(pos_scores + neg_scores) - len(pos_scores) / len(forecasts)) < 0.1
    pre_cutoff_forecasts = run_forecast(
        [row for row in snapshots if row[3] < DEFAULT_CUTOFF]
    )
    assert [row[:3] for row in pre_cutoff_forecasts] == [row[:3] for row in forecasts]

    day_before_cutoff = DEFAULT_CUTOFF - timedelta(1)
    assert run_forecast(
        [(1, "new", day_before_cutoff, day_before_cutoff, None, None)]
    ) == [("new", 1, 0.5, False)]


def test_forecast_auc_and_calibration_on_shared_tables(spark):
    forecasts = collect_sorted_rows(
        forecast_sheet_activity(spark, data_dir("sf0.1")), "probability", "saved"
    )
    pos_scores, neg_scores = (
        [p for p, outcome in forecasts if outcome == label] for label in (True, False)
    )
    assert len(forecasts) >= 500
    assert (
        sum((pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores)
        / len(pos_scores)
        / len(neg_scores)
        >= 0.58
    )
    assert abs(mean(pos_scores + neg_scores) - len(pos_scores) / len(forecasts)) <= 0.15


def test_clustering_recovers_synthetic_formats(spark, tmp_path):
    rng = random.Random(8)
    places = [
        "Harbour",
        "Valley",
        "Hill",
        "Lakeside",
        "Forest",
        "Meadow",
        "Riverside",
        "Village",
    ]
    labels = rng.choices(
        ["Book Circle", "Speaker Hour", "Meditation", "Step Workshop"], k=400
    )
    titles = [
        f"{rng.choice(places)} {label} {rng.choice(['', '(Open)', 'Men'])}"
        for label in labels
    ]
    listings = [
        make_listing(title=title, notes=rng.choice([None, "Cameras optional"]))
        for title in titles
    ]
    listings += [make_listing(title=None, notes="Yoga")] * 20 + [
        make_listing(title="?")
    ]
    labels += ["Yoga"] * 20 + ["?"]
    input_dir = write_input_tables(
        tmp_path,
        sheet_rows=make_sheet_rows("s", *listings, make_listing(time=None)) * 2,
    )
    assignments = collect_sorted_rows(
        meeting_format_clusters(spark, input_dir), "row_idx", "format_name"
    )
    formats_by_label = defaultdict(set)
    for label, (_, format_name) in zip(labels, assignments, strict=True):
        formats_by_label[label].add(format_name)
    assert formats_by_label == {label: {label.lower()} for label in labels} | {
        "?": {None}
    }


def test_clustering_keeps_rare_format_and_ignores_etiquette_notes(spark, tmp_path):
    common = [
        make_listing(title=title, notes="Cameras optional")
        for title in ("Discussion", "Book Circle")
    ]
    rare = [make_listing(title="Meditation")] * 19 + [
        make_listing(title="Thornwick Meditation")
    ]
    untitled = [
        make_listing(title=None, notes=notes)
        for notes in ("Cameras optional", "Silent meditation today")
    ]
    rows = make_sheet_rows("s", *common * 6_000, *rare, *untitled * 30)
    assignments_df = meeting_format_clusters(
        spark, write_input_tables(tmp_path, sheet_rows=rows)
    )
    counts = collect_sorted_rows(assignments_df.groupBy("format_name").count())
    assert counts == [
        ("book circle", 6_000),
        ("discussion", 6_000),
        ("meditation", 50),
        (None, 30),
    ]


@pytest.mark.parametrize(
    "titles", [[], ["Yoga"], ["Discussion", "Speaker Hour", "Yoga"] * 27]
)
def test_clustering_handles_few_distinct_titles(spark, tmp_path, titles):
    input_dir = write_input_tables(
        tmp_path,
        sheet_rows=make_sheet_rows(
            "s", *(make_listing(title=title) for title in titles)
        ),
    )
    assignments = collect_sorted_rows(
        meeting_format_clusters(spark, input_dir, input_dir), "title", "format_name"
    )
    assert assignments == sorted((title, title.lower()) for title in titles)
    assert dict(
        collect_sorted_rows(
            OverwriteTable(spark, input_dir, "formats").read(), "label", "listing_count"
        )
    ) == Counter(titles)
