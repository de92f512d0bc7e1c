"""Row-by-row reference implementation of the film and rental CDC jobs, used as a test oracle."""

import json
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from reelmart.sources.schema import (
    FILM,
    RATINGS,
    RENTAL_VALUE_COLUMNS,
    SPECIAL_FEATURES,
)

CHILD_TABLES = ("inventory", "film_actor", "film_category")
_REQUIRED_COLUMNS = (
    "film_id title language_id rental_duration rental_rate replacement_cost".split()
)
_MONEY_LIMITS = {"rental_rate": 100, "replacement_cost": 1000}
_INTEGER_BITS = {
    "release_year": 31,
    "rental_duration": 31,
    "length": 31,
    "language_id": 63,
    "original_language_id": 63,
}


def read_tables(folder: Path) -> dict[str, list[dict]]:
    """Read the tables as lists of rows, with each changelog deduplicated and sorted by seq."""
    table_names = (
        "film",
        *CHILD_TABLES,
        "rental",
        "renter",
        "staff",
        "film_changes",
        "rental_changes",
    )
    tables = {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist()
        for name in table_names
    }
    for changelog_name in ("film_changes", "rental_changes"):
        tables[changelog_name] = [
            row
            for _, row in sorted(
                {row["seq"]: row for row in tables[changelog_name]}.items()
            )
        ]
    return tables


def apply_film_changes(tables: dict, changelog: list[dict]) -> tuple[dict, dict, set]:
    """Return films by ID, an original-to-final film ID map for child rows, and rejected seqs."""
    films = {row["film_id"]: row for row in tables["film"]}
    original_ids_by_current_id = {
        row["film_id"]: [row["film_id"]]
        for name in CHILD_TABLES
        for row in tables[name]
    }
    rejected_seqs = set()
    for change in (
        change for change in changelog if change["op"] in ("insert", "update", "delete")
    ):
        old_id = None if change["op"] == "insert" else change["old_film_id"]
        defaults = {field.name: field.default for field in FILM.fields}
        before = defaults if change["op"] == "insert" else films.get(old_id)
        after = (
            before and change["op"] != "delete" and _apply_film_change(before, change)
        )
        if (
            before
            and change["op"] == "delete"
            and old_id not in original_ids_by_current_id
        ):
            del films[old_id]
        elif after and (after["film_id"] == old_id or after["film_id"] not in films):
            films.pop(old_id, None)
            films[after["film_id"]] = after
            if old_id is not None and old_id in original_ids_by_current_id:
                cascaded_ids = original_ids_by_current_id.pop(old_id)
                original_ids_by_current_id.setdefault(after["film_id"], []).extend(
                    cascaded_ids
                )
        else:
            rejected_seqs.add(change["seq"])
    return (
        films,
        {
            original_id: final_id
            for final_id, original_ids in original_ids_by_current_id.items()
            for original_id in original_ids
        },
        rejected_seqs,
    )


def count_child_rows(tables: dict, final_ids: dict) -> list[Counter]:
    return [
        Counter(final_ids[row["film_id"]] for row in tables[name])
        for name in CHILD_TABLES
    ]


def apply_rental_changes(tables: dict, changelog: list[dict]) -> list[dict]:
    rentals = {row["rental_id"]: row for row in tables["rental"]}
    parent_tables = {
        "inventory_id": "inventory",
        "customer_id": "renter",
        "staff_id": "staff",
    }
    parent_ids = {
        key: {row[key] for row in tables[name]} for key, name in parent_tables.items()
    }
    for change in changelog:
        key = change["rental_id"]
        is_valid = change["rental_date"] and all(
            change[name] in parent_ids[name] for name in parent_ids
        )
        if change["op"] == "insert" and key is None:
            key = ("offline", change["seq"])
        if change["op"] == "delete":
            rentals.pop(key, None)
        elif change["op"] in ("insert", "update") and is_valid and key is not None:
            rentals[key] = {name: change[name] for name in RENTAL_VALUE_COLUMNS}
    return list(rentals.values())


def _apply_film_change(before: dict, change: dict) -> dict | None:
    try:
        payload = "{}" if change["new_fields"] is None else change["new_fields"]
        raw_fields = json.loads(payload, parse_float=str, parse_int=str).items()
        fields = {
            name: _parse_field(name, text)
            for name, text in raw_fields
            if name in FILM.columns[3:-1]
        }
    except (ValueError, AttributeError):
        return None
    row = before | fields | {name: change[f"new_{name}"] for name in FILM.columns[:3]}
    is_valid = (
        all(row[name] is not None for name in _REQUIRED_COLUMNS)
        and len(row["title"]) <= 128
        and 0 <= row["rental_duration"] <= 255
        and 0 <= (row["length"] or 0) <= 65535
        and row["rating"] in (None, *RATINGS)
        and set(row["special_features"] or ()) <= {None, *SPECIAL_FEATURES}
    )
    timestamp_update = {} if row == before else {"last_update": change["changed_at"]}
    return row | timestamp_update if is_valid else None


def _parse_field(name: str, text: str | None):
    if text is None or name == "rating":
        return text
    if name == "special_features":
        return text.split(",") if text else []
    if name in _MONEY_LIMITS and re.fullmatch(r"[+-]?\d+(\.\d+)?", str(text)):
        amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(amount) < _MONEY_LIMITS[name]:
            return amount
    if name in _INTEGER_BITS and re.fullmatch(r"[+-]?\d+", str(text)):
        if -(2 ** _INTEGER_BITS[name]) <= int(text) < 2 ** _INTEGER_BITS[name]:
            return int(text)
    raise ValueError(name)
