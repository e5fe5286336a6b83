import pytest

from hoopmart.ingest import box_scores
from hoopmart.layouts.documents import flatten_documents
from hoopmart.layouts.star import build_position_seed_rows
from hoopmart.quality import drift, keys
from hoopmart.quality import rows as row_rules
from hoopmart.record import COUNT_COLUMNS
from hoopmart.storage.store import TableStore
from hoopmart.tables import DOCUMENTS
from tests.builders import (
    entry,
    make_fact,
    make_df,
    game_row,
    make_box_score_line,
    lines,
    player_row,
    rows,
    star,
    team_row,
)


def make_document(doc_id, game_id="a", person=1, **stats):
    return {
        "doc_id": doc_id,
        "source_game_id": game_id,
        "team": {"source_team_id": 10, "team_name": "", "team_tricode": ""},
        "player": {"source_person_id": person, "display_name": ""},
        "stats": {
            **{name: make_fact()[name] for name in COUNT_COLUMNS},
            "plus_minus_points": 0.0,
            **stats,
        },
    }


def test_documents_missing_required_fields_are_quarantined(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    documents = make_df(
        spark,
        DOCUMENTS,
        [make_document(1), {**make_document(2, points=None), "team": None}],
    )
    assert rows(row_rules.split_documents(documents, store)) == [
        (2, "stats.points", 2),
        (2, "team", 2),
    ]
    assert rows(store.read(row_rules.VALID_DOCUMENTS), "doc_id") == [1]
    assert rows(store.read(row_rules.INVALID_DOCUMENTS), "doc_id") == [2]


def test_limits_are_inclusive_and_count_code_points(spark):
    at_limit = entry(
        teamTricode=" 🏀🏀🏀 ",
        points=32767,
        assists=-32768,
        freeThrowsPercentage=9.9999,
        minutes="999:00",
    )
    over_limit = entry(
        teamTricode="ABCD", plusMinusPoints=32767.5, freeThrowsPercentage=-10
    )
    assert rows(
        row_rules.find_limit_violations(
            box_scores.clean_lines(
                lines(spark, make_box_score_line(at_limit, over_limit))
            )
        )
    ) == [
        (1, 1, "free_throws_percentage", "out_of_range", -10.0),
        (1, 1, "plus_minus_points", "out_of_range", 32767.5),
        (1, 1, "team_tricode", "too_long", 4.0),
    ]


def test_detects_inconsistent_stats(spark):
    facts = [
        make_fact(
            person=1,
            points=3,
            field_goals_made=1,
            field_goals_attempted=1,
            three_pointers_made=1,
            three_pointers_attempted=1,
        ),
        make_fact(person=2, minutes_played_seconds=0),
        make_fact(person=3, minutes_played_seconds=0, steals=-1),
        make_fact(person=4, free_throws_made=1, rebounds_total=1),
    ]
    violations = rows(
        row_rules.find_inconsistencies(star(spark, facts).facts),
        "source_person_id",
        "rule",
    )
    assert violations == [
        (3, "idle"),
        (3, "negative"),
        (4, "points"),
        (4, "rebounds"),
        (4, "shots"),
    ]


def test_duplicate_check_counts_null_values_as_versions_and_ignores_null_keys(spark):
    documents = [
        make_document(1),
        make_document(2),
        make_document(3, points=None),
        make_document(4, None),
        make_document(5, None),
        make_document(6, "b"),
    ]
    duplicates_df = keys.duplicate_keys(
        {
            "documents": flatten_documents(make_df(spark, DOCUMENTS, documents)),
            "facts": star(spark, [make_fact("b")]).facts,
        }
    )
    assert rows(duplicates_df) == [("documents", "a", 10, 1, 3, 2)]


def test_detects_orphaned_foreign_keys(spark):
    facts = [
        make_fact("a", position_code=""),
        make_fact("b", 11, 2, position_code="g"),
        make_fact("b", 10, 1),
    ]
    orphans_df = keys.orphans(
        star(
            spark,
            facts,
            [game_row("a", home_team_id=12)],
            [team_row(10)],
            [player_row(1)],
        )
    )
    assert rows(orphans_df) == [
        ("fact_game", "b", 2),
        ("fact_player", "2", 1),
        ("fact_position", "g", 1),
        ("fact_team", "11", 1),
        ("game_home_team", "12", 1),
    ]


def test_seeding_is_idempotent_and_missing_seed_raises(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert [keys.seed_positions(store).count() for _ in range(2)] == [6, 6]
    with pytest.raises(keys.MissingSeedError, match="'C'"):
        keys.verify_seeds(
            build_position_seed_rows(spark).filter("position_code <> 'C'")
        )


def test_reconcile_reports_drift_between_facts_and_documents(spark):
    facts = [
        make_fact("same", points=2),
        make_fact("star", points=1),
        make_fact("drift"),
        make_fact("drift", person=2, points=5),
    ]
    documents = [
        make_document(1, "same", points=9),
        make_document(2, "same", points=2),
        make_document(3, "docs", points=4),
        make_document(4, "drift", blocks=None),
        make_document(5, "drift", person=3),
        make_document(6, "drift", person=None),
    ]
    assert rows(
        drift.reconcile(star(spark, facts).facts, make_df(spark, DOCUMENTS, documents))
    ) == [
        ("docs", "not_in_star", 0, 0, 0, 1, -4),
        ("drift", "drifted", 0, 1, 1, 1, 5),
        ("same", "in_sync", 1, 0, 0, 0, 0),
        ("star", "not_in_documents", 0, 0, 1, 0, 1),
    ]
