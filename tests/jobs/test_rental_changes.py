from datetime import datetime

import pytest

from reelmart import open_tables, read_published
from reelmart.jobs import rental_changes
from tests.support.results import assert_same_rows, collect_by_key, collect_rows
from tests.support.stops import stopped_before_publishing

STORED = datetime(2005, 5, 1)
CHANGED = datetime(2006, 2, 20)


@pytest.fixture
def tables(shop):
    shop.copy()
    shop.add("renter")
    shop.add("staff")
    for day in ("01", "02", "03"):
        shop.rental("1.00", rental_date=f"2005-05-{day}")
    valid_fields = {
        "rental_date": "2005-05-01",
        "inventory_id": 1,
        "customer_id": 1,
        "staff_id": 1,
    }
    for op, rental_id, values in [
        ("update", 1, valid_fields),
        (
            "update",
            2,
            {**valid_fields, "rental_date": "2005-05-02", "return_date": "2006-02-20"},
        ),
        ("update", 2, {**valid_fields, "inventory_id": 9, "staff_id": None}),
        ("delete", 3, {}),
        ("insert", None, valid_fields),
        ("update", None, valid_fields),
        ("heartbeat", None, {}),
        ("erase", 50, {}),
    ]:
        shop.add(
            "rental_changes", op=op, rental_id=rental_id, changed_at=CHANGED, **values
        )
    shop.rows["rental_changes"] = shop.rows["rental_changes"][::-1] * 2
    return shop.write()


def test_apply_publishes_rentals_payments_and_audit_tables_atomically(
    spark, tables, output
):
    with stopped_before_publishing():
        rental_changes.rental_changes_apply(spark, tables, output)
    with pytest.raises(FileNotFoundError):
        read_published(spark, output)

    for _ in range(2):
        rentals = rental_changes.rental_changes_apply(spark, tables, output)

    published = read_published(spark, output)
    assert published.number == 1
    assert collect_by_key(rentals, "rental_id", "last_update") == {
        1: STORED,
        2: CHANGED,
        51: CHANGED,
    }
    assert collect_by_key(published["payment"], "payment_id", "rental_id") == {
        1: 1,
        2: 2,
        3: None,
    }
    assert collect_by_key(published["quarantine"], "seq", "reasons") == {
        3: ["inventory_id: unknown", "staff_id: missing"],
        6: ["rental_id: missing"],
        8: ["op: unknown"],
    }
    assert collect_rows(published["double_entries"]) == [(STORED, 1, 1, 2)]


def test_upsert_is_idempotent(spark, awkward, output):
    first_run = rental_changes.upsert_with_last_update(spark, awkward, output).drop(
        "action"
    )
    second_run = rental_changes.upsert_with_last_update(
        spark,
        open_tables(spark, awkward).replacing(rental=first_run),
        output,
        run_time=CHANGED,
    )
    assert set(collect_rows(second_run, "action")) == {"unchanged"}
    assert_same_rows(second_run.drop("action"), first_run)


def test_delete_publishes_rental_and_payment_tables(spark, tables, output):
    payments = rental_changes.delete_rentals_set_null(spark, tables, output)
    assert collect_by_key(payments, "payment_id", "detached") == {
        1: False,
        2: False,
        3: True,
    }
    published = read_published(spark, output)
    assert sorted(collect_rows(published["rental"], "rental_id")) == [1, 2]
    assert collect_by_key(published["payment"], "payment_id", "rental_id") == {
        1: 1,
        2: 2,
        3: None,
    }
    assert {partition_dir.name for partition_dir in output.glob("*/*/*_month=*")} == {
        "rental_month=2005-05-01",
        "payment_month=2005-05-01",
    }


def test_upsert_partitions_by_month_including_null_dates(spark, shop, output):
    shop.rental(rental_date="2005-05-01")
    shop.add("rental_changes", op="insert", rental_id=2, rental_date=None)
    merged = rental_changes.upsert_with_last_update(spark, shop.write(), output)
    assert collect_by_key(merged, "rental_id", "rental_date") == {1: STORED, 2: None}
    assert len(list(output.glob("rental/*/rental_month=*"))) == 2


def test_applies_change_log_incrementally_to_previous_output(spark, shop, output):
    shop.copy()
    shop.add("staff")
    shop.customers(9)
    shop.rental()
    log = [
        (1, "insert", None, 2),
        (5, "update", 1, 3),
        (3, "update", 1, 4),
        (6, "insert", 2, 5),
    ]
    valid_fields = {"rental_date": "2006-02-20", "inventory_id": 1, "staff_id": 1}
    for seq, op, rental_id, customer_id in [*log, (2, "insert", None, 6)]:
        change = {
            "seq": seq,
            "op": op,
            "rental_id": rental_id,
            "customer_id": customer_id,
        }
        shop.add("rental_changes", **change, **valid_fields)
    all_changes = shop.rows.pop("rental_changes")
    shop.deliver("rental_changes", all_changes[:2])
    tables = shop.write()
    first_run = rental_changes.rental_changes_apply(spark, tables, output)
    assert collect_by_key(first_run, "rental_id", "customer_id") == {1: 3, 2: 2}

    shop.deliver("rental_changes", all_changes)
    updated_tables = read_published(spark, output).as_tables(over=tables)
    second_run = rental_changes.rental_changes_apply(spark, updated_tables, output)
    assert collect_by_key(second_run, "rental_id", "customer_id") == {
        1: 3,
        2: 5,
        3: 2,
        4: 6,
    }
    assert len(list(output.glob("rental/*/rental_month=2006-02-01"))) == 2
