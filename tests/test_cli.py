from datetime import date, datetime
from decimal import Decimal

import pytest

from reelmart import cli, read_published
from reelmart.registry import discover_queries
from tests.support.results import collect_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark.newSession())
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize(
    ("line", "name", "value"),
    [
        ("rewards_report in --min-amount 5.50", "min_amount", Decimal("5.50")),
        ("rfm_segments in --as-of 2006-03-01", "as_of", date(2006, 3, 1)),
        ("rfm_segments in --scoring best_high", "scoring", "best_high"),
        (
            "get_customer_balance in --effective 2006-03-01",
            "effective",
            datetime(2006, 3, 1),
        ),
        ("film_in_stock in --film-id 7", "film_id", 7),
        ("film_text_sync in --output out --null-safe", "null_safe", True),
    ],
)
def test_parses_options_as_query_parameter_types(line, name, value):
    assert getattr(cli.build_parser().parse_args(line.split()), name) == value


def test_command_help_includes_docstring_summary(capsys):
    parser = cli.build_parser()
    for name, query in discover_queries().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert query.__doc__.splitlines()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("database_install nowhere", "required: --output"),
        ("rewards_report nowhere --min-amount much", "not an amount"),
        ("rewards_report nowhere --min-amount 0", "above zero"),
        ("rewards_report nowhere", "no table payment"),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(*line.split())
    assert exc_info.value.code and complaint in capsys.readouterr().err


def test_report_is_printed_or_exported(run, spark, shop, output, capsys):
    shop.film(title="SEA")
    tables = shop.write()
    run("sql", tables, "--statement", "SELECT lower(title) FROM film")
    assert "sea" in capsys.readouterr().out
    run(
        "film_text_search",
        tables,
        "--query",
        "sea",
        "--export",
        output,
        "--format",
        "csv",
    )
    assert collect_rows(spark.read.csv(str(output), header=True)) == [("1", "SEA", "1")]


def test_job_publishes_to_output_path(run, spark, shop, output):
    shop.film(title="SEA")
    run("film_text_sync", shop.write(), "--output", output)
    assert collect_rows(read_published(spark, output)["film_text"], "title") == ["SEA"]


def test_report_reads_job_output_with_after_option(run, spark, shop, output, tmp_path):
    deleted_rental_id = shop.rental(inventory_id=shop.copy())
    shop.add("rental_changes", op="delete", rental_id=deleted_rental_id)
    tables = shop.write()
    run("delete_rentals_set_null", tables, "--output", output)
    run("inventory_in_stock", tables, "--after", output, "--export", tmp_path / "stock")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/stock")) == [(1, True)]
