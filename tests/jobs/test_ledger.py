from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from reelmart import read_published
from reelmart.jobs.ledger import customer_ledger, rental_ledger
from tests.support.results import collect_by_key, collect_rows


def test_ledger_balances_customer_lookup_and_storage_layout(
    spread_out, shop, output, capsys
):
    shop.copy(
        shop.film(rental_duration=3, rental_rate="2.00", replacement_cost="20.00")
    )
    shop.rental(
        "2.00", "6.00", rental_date="2006-01-01 23:59", return_date="2006-01-10"
    )
    shop.rental("2.00", "-1.00", rental_date="2006-02-05", customer_id=2)
    shop.rental(rental_date="2006-03-01", return_date="2006-02-01")
    shop.rental("4.00", inventory_id=9)
    for rental_id in (None, 77):
        shop.add("payment", rental_id=rental_id, amount="0.50")

    ledger = rental_ledger(spread_out, shop.write(), output)

    columns = "days_overdue", "replacement_charge", "payments", "paid", "outstanding"
    assert collect_by_key(ledger, "rental_id", *columns) == {
        1: (6, "0.00", 2, "8.00", "0.00"),
        2: (7, "20.00", 2, "1.00", "28.00"),
        3: (0, "0.00", 0, "0.00", "2.00"),
        4: (None, None, 1, "4.00", None),
    }
    published = read_published(spread_out, output)
    assert collect_rows(published["unassigned_payments"], "amount") == ["0.50", "0.50"]
    published["rental"].join(published["payment"], "rental_id").explain()
    assert "Exchange" not in capsys.readouterr().out
    # Corrupt the other customer's file so that the lookup fails unless it is pruned.
    [other_file] = set(
        collect_rows(ledger.where("customer_id = 1").select(F.input_file_name()))
    )
    Path(urlparse(other_file).path).write_text("spoilt")
    assert collect_rows(customer_ledger(spread_out, output, 2), "rental_id") == [2]
