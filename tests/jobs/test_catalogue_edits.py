"""Tests for applying film changes. All edits, including the invalid ones, are synthetic."""

from datetime import datetime

from reelmart import read_published
from reelmart.jobs.catalogue_edits import CHILD_COUNT_COLUMNS, film_changes_apply
from reelmart.operators import replay
from reelmart.plans.audits import audit_foreign_keys
from tests.support import by_hand
from tests.support.results import assert_same_rows, collect_by_key, collect_rows


def test_result_matches_row_by_row_replay(
    spark, any_tables, awkward, output, monkeypatch
):
    if any_tables == awkward:
        monkeypatch.setattr(replay, "EDITS_PER_PASS", 8)
    tables = by_hand.read_tables(any_tables)
    films, final_ids, rejected_seqs = by_hand.apply_film_changes(
        tables, tables["film_changes"]
    )
    counts = dict(
        zip(CHILD_COUNT_COLUMNS.values(), by_hand.count_child_rows(tables, final_ids))
    )

    result = film_changes_apply(spark, any_tables, output).orderBy("film_id")

    assert result.toArrow().to_pylist() == [
        film | {name: counts[name][film_id] for name in counts}
        for film_id, film in sorted(films.items())
    ]
    published = read_published(spark, output)
    assert sorted(collect_rows(published["quarantine"], "seq")) == sorted(rejected_seqs)
    assert_same_rows(
        published["film_text"], result.select("film_id", "title", "description")
    )
    sources = any_tables, published.as_tables(over=any_tables)
    violations_before, violations_after = (
        sum(collect_rows(audit_foreign_keys(spark, s), "violations")) for s in sources
    )
    assert violations_after <= violations_before


def test_records_rejection_reasons_and_rerun_is_idempotent(spark, shop, output):
    shop.copy(shop.film())
    shop.film(rating="unheard of")
    shop.copy(film_id=5)
    for day, (op, old_id, new_id, fields) in enumerate(
        [
            ("delete", 1, None, None),
            ("update", 1, 2, None),
            ("update", 2, 3, None),
            ("update", 2, 2, '{"rating": "R"}'),
            ("update", 2, 3, None),
            ("update", 3, 3, '{"rating": "R"}'),
            ("update", 1, 5, None),
            ("delete", 1, None, None),
            ("insert", None, 1, "{}"),
            ("insert", None, 1, '{"language_id": 1}'),
        ],
        1,
    ):
        edit = {
            "old_film_id": old_id,
            "new_film_id": new_id,
            "new_title": "x",
            "new_fields": fields,
        }
        shop.add("film_changes", op=op, changed_at=datetime(2006, 3, day), **edit)
    tables = shop.write()

    films = film_changes_apply(spark, tables, output)

    assert collect_by_key(films, "film_id", "rating", "copies", "last_update") == {
        1: ("G", 0, datetime(2006, 3, 10)),
        3: ("R", 0, datetime(2006, 3, 5)),
        5: ("G", 2, datetime(2006, 3, 7)),
    }
    published = read_published(spark, output)
    assert collect_by_key(published["quarantine"], "seq", "reasons") == {
        1: ["key: held by child rows"],
        2: ["key: taken"],
        3: ["row: still breaks a limit"],
        8: ["key: unknown"],
        9: ["language_id: not_null"],
    }
    assert_same_rows(
        film_changes_apply(spark, published.as_tables(over=tables), output), films
    )
