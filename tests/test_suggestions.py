"""Suggestions and SLA predictions, on made-up tickets with expected values worked out by hand."""

from datetime import datetime

import pytest

from conftest import rows_of
from deskmetrics.operators import sla_model as M
from deskmetrics.operators.suggestions import resolution_suggestions

DAY = [datetime(2024, 5, d) for d in range(1, 6)]


def test_the_most_similar_solved_tickets_are_suggested(spark):
    tickets = [
        ("O1", "New", "Printer: paper JAM, ref 12a", None, None), ("O2", "On Hold", "vpn down", None, None), ("O3", "New", " 123 ", None, None),
        ("S1", "Closed", "paper jam printer ref", DAY[1], "old"), ("S2", "Closed", "Paper jam printer REF 9", DAY[2], "new"),
        ("S3", "Closed", "printer jam", DAY[4], "half"), ("S4", "Closed", "jam", DAY[4], "too little"), ("S5", "Closed", "ref jam", None, "no time"),
        ("S6", "Closed", "paper jam printer ref", DAY[3], None), ("S7", "closed", "paper jam printer ref", DAY[3], "other state"), ("S8", "Closed", "77", DAY[0], "none"),
    ]
    frame = spark.createDataFrame([(n, s, t, at, "Fix", notes) for n, s, t, at, notes in tickets],
                                  "inc_number string, inc_state string, inc_short_description string, inc_resolved_at timestamp_ntz, "
                                  "inc_close_code string, inc_close_notes string")
    assert sorted(rows_of(resolution_suggestions(frame))) == [
        ("O1", 1, "S2", 1.0, "Fix", "new"), ("O1", 2, "S1", 1.0, "Fix", "old"), ("O1", 3, "S3", 0.5, "Fix", "half")]
    assert resolution_suggestions(frame.limit(0)).isEmpty()


def test_predictions_start_from_the_level_and_follow_the_caller(spark):
    fields = "inc_number string, priority_level string, inc_caller_id string, inc_cmdb_ci string, missed int"
    past = spark.createDataFrame([(f"P{k}", "High", "bot" if k < 100 else "eve", "ci", int(k >= 100)) for k in range(200)] + [("L", "Low", "eve", "ci", None)], fields)
    new = spark.createDataFrame([("A", "High", "bot", "new", 0), ("B", "High", "ann", "ci", 1), ("C", "Low", "eve", "ci", None)], fields)
    scored = M.miss_probability(new, M.fit_sla_model(past)).cache()
    # The bot missed none of 100: half of its level's share of a half.
    assert {r["inc_number"]: r["miss_probability"] for r in scored.collect()} == {"A": 0.25, "B": 0.5, "C": 0.5}
    assert rows_of(M.prediction_errors(scored)) == [(2, pytest.approx((0.0625 + 0.25) / 2), 0.25)]
    assert {r["miss_probability"] for r in M.miss_probability(new, M.fit_sla_model(past.limit(0))).collect()} == {0.5}
