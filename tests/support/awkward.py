"""Generate random edge-case tables that satisfy only primary key and NOT NULL constraints.

All names, addresses and malformed JSON are synthetic test data. Values are drawn from short lists
so that ties and duplicates are common.
"""

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

from tests.support.shop import DatasetBuilder

NAMES = [
    "ANN",
    "ann",
    "MARY ANN",
    "o'neil-DOV",
    "",
    " Éva ",
    "ЖОЛ",
    "ｚ",
    "😀",
    "N" * 46,
]
CATEGORIES = ["Spy", "Spy", "Spy Farce", "SPY", "", "ｚ", "😀", "C" * 26]
TITLES = ["CAFÉ", "Smuggler's café", "cafe, too", " A", "", "灯台", "😀", "T" * 129]
DESCRIPTIONS = [
    None,
    "",
    "lighthouse-LIGHTHOUSE\nlighthouses",
    "café2 smuggler_café",
    "plain",
]
FEATURES = [None, [], ["Trailers"], ["Trailers", None], ["trailers", "Commentaries"]]
EMAILS = [None, "", "a@example.com", "A@example.com ", "e" * 51]
AMOUNTS = ["0.00", "0.99", "0.99", "1.00", "2.99", "4.99", "-4.99", "999.99", "-999.99"]
OPS = [
    "insert",
    "insert",
    "update",
    "update",
    "update",
    "delete",
    "heartbeat",
    "UPDATE",
]
FILM_FIELDS = [
    None,
    "{}",
    '{"rental_rate": 2.995, "length": "90", "rating": null, "colour": "red"}',
    '{"rental_duration": null, "special_features": "Trailers,,x", "Rating": "R"}',
    '{"replacement_cost": "-0.005", "special_features": "", "language_id": 9000000000}',
    '{"rental_rate": 99.995}',
    '{"length": 3000000000}',
    '{"length": "1.5"}',
    '{"release_year": ""}',
    '{"rating": "PG',
    "[]",
    "",
]
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2005, 4, 3, 2, 30),
    datetime(2005, 8, 14, 23, 59, 59),
    datetime(2005, 8, 15),
    datetime(2005, 10, 30, 1, 30),
    datetime(2005, 12, 1),
    datetime(2005, 12, 31, 23, 59, 59),
    datetime(2005, 12, 31, 23, 59, 59, 1),
    datetime(2006, 1, 1),
    datetime(2006, 1, 31, 23, 59, 59, 999999),
    datetime(2006, 2, 1),
    datetime(2006, 2, 13, 12),
    datetime(2006, 2, 15),
    datetime(2040, 2, 29, 18),
]
RENTAL_DURATIONS = [
    None,
    *(timedelta(hours=hours) for hours in (-30, 0, 1, 24, 72, 73, 100, 900)),
]


class _RandomValueGenerator(random.Random):
    def keys(self, count: int) -> list[int]:
        """Return distinct IDs, including zero, a negative value and one that exceeds 32 bits."""
        return self.sample([0, -7, 2**40, *range(1, count - 2)], count)

    def link(self, keys: list[int]) -> int:
        """Return a skewed foreign key: a third reference one hot key, and some are orphaned."""
        draw = self.random()
        return keys[0] if draw < 1 / 3 else 2**41 if draw > 0.95 else self.choice(keys)

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def moment(self) -> datetime:
        return self.choice(TIMESTAMPS) - timedelta(
            self.choice([0, 0, 0, 1, 3, 40, 200])
        )


def generate_edge_case_dataset(folder: Path, seed: int) -> DatasetBuilder:
    shop = DatasetBuilder(folder)
    dice = _RandomValueGenerator(seed)
    row_counts = {
        "film": 30,
        "inventory": 90,
        "renter": 47,
        "address": 25,
        "staff": 7,
        "store": 5,
    }
    keys = {
        table: dice.keys(row_count)
        for table, row_count in {**row_counts, "rental": 500}.items()
    }
    for add_rows in (
        _add_catalogue_rows,
        _add_people_and_stores,
        _add_transactions,
        _add_rental_changes,
        _add_film_changes,
    ):
        add_rows(shop, dice, keys)
    for changelog in (shop.rows["rental_changes"], shop.rows["film_changes"]):
        changelog += dice.sample(changelog, len(changelog) // 5)
    for rows in shop.rows.values():
        dice.shuffle(rows)
    return shop


def _add_catalogue_rows(
    shop: DatasetBuilder, dice: _RandomValueGenerator, keys: dict
) -> None:
    for film_id in keys["film"]:
        shop.add(
            "film",
            film_id=film_id,
            title=dice.choice(TITLES),
            description=dice.choice(DESCRIPTIONS),
            rental_duration=dice.choice([-1, 0, 3, 3, 3, 5, 256, 2**31 - 1]),
            rental_rate=dice.choice(["0.00", "0.99", "2.99", "99.99", "-1.00"]),
            length=dice.choice([None, -1, 90, 91, 2**31 - 1]),
            replacement_cost=dice.choice(["0.00", "19.99", "999.99", "-5.00"]),
            rating=dice.choice([None, "", "G", "PG", "pg", "PG "]),
            special_features=dice.choice(FEATURES),
        )
    film_ids = [*keys["film"], 2**41]
    for film_id, category_id in dice.sample(
        list(product(film_ids, range(len(CATEGORIES)))), 60
    ):
        shop.add(
            "film_category",
            film_id=film_id,
            category_id=category_id,
            category=CATEGORIES[category_id],
        )
    for film_id, actor_id in dice.sample(
        list(product([*film_ids, None], range(40))), 90
    ):
        name_fields = {
            "first_name": NAMES[actor_id % len(NAMES)],
            "last_name": dice.choice(NAMES[3:5]),
        }
        shop.add("film_actor", film_id=film_id, actor_id=actor_id, **name_fields)
    for inventory_id in keys["inventory"]:
        foreign_keys = {
            "film_id": dice.link(keys["film"]),
            "store_id": dice.link(keys["store"][:-1]),
        }
        shop.add("inventory", inventory_id=inventory_id, **foreign_keys)


def _add_people_and_stores(
    shop: DatasetBuilder, dice: _RandomValueGenerator, keys: dict
) -> None:
    for address_id in keys["address"]:
        shop.add(
            "address",
            address_id=address_id,
            address=dice.choice(['1 "Old" Lane,\nRear', "", "A" * 51]),
            city_id=dice.randrange(9),
            city=dice.choice(NAMES),
            country_id=dice.randrange(20),
            country=dice.choice(NAMES),
            postal_code=dice.choice([None, "", "00012", "1" * 11]),
            location=dice.randbytes(25),
        )
    for table, key_column in (("renter", "customer_id"), ("staff", "staff_id")):
        for person_id in keys[table]:
            shop.add(
                table,
                **{key_column: person_id},
                first_name=dice.choice(NAMES),
                last_name=dice.choice(NAMES[:3]),
                email=dice.choice(EMAILS),
                active=dice.random() < 0.7,
                store_id=dice.link(keys["store"]),
                address_id=dice.link(keys["address"]),
            )
    for store_id in keys["store"]:
        manager_id = dice.link(keys["staff"])
        address_id = dice.link(keys["address"])
        shop.add(
            "store",
            store_id=store_id,
            manager_staff_id=manager_id,
            address_id=address_id,
        )


def _generate_rental_fields(dice: _RandomValueGenerator, keys: dict) -> dict:
    rental_date = dice.moment()
    duration = dice.choice(RENTAL_DURATIONS)
    return {
        "rental_date": rental_date,
        "return_date": None if duration is None else rental_date + duration,
        "inventory_id": dice.link(keys["inventory"][:-10]),
        "customer_id": dice.link(keys["renter"][:-3]),
        "staff_id": dice.link(keys["staff"][:-1]),
    }


def _add_transactions(
    shop: DatasetBuilder, dice: _RandomValueGenerator, keys: dict
) -> None:
    for rental_id in keys["rental"]:
        amounts = dice.choices(AMOUNTS, k=dice.choice([0, 1, 1, 2]))
        shop.rental(
            *amounts, rental_id=rental_id, **_generate_rental_fields(dice, keys)
        )
    for _ in range(300):
        shop.add(
            "payment",
            rental_id=dice.maybe(dice.link(keys["rental"])),
            customer_id=dice.link(keys["renter"]),
            staff_id=dice.link(keys["staff"]),
            amount=dice.choice(AMOUNTS[:-1]),
            payment_date=dice.moment(),
            last_update=dice.maybe(dice.moment()),
        )


def _add_rental_changes(
    shop: DatasetBuilder, dice: _RandomValueGenerator, keys: dict
) -> None:
    rentals_by_id = {row["rental_id"]: row for row in shop.rows["rental"]}
    changed_ids = [*keys["rental"][:60], *range(1000, 1020)]
    for seq in dice.keys(240):
        rental_id = dice.maybe(dice.link(changed_ids))
        values = {
            name: dice.maybe(value)
            for name, value in _generate_rental_fields(dice, keys).items()
        }
        if rental_id in rentals_by_id and dice.random() < 0.3:
            values = {name: rentals_by_id[rental_id][name] for name in values}
        metadata = {"seq": seq, "op": dice.choice(OPS), "changed_at": dice.moment()}
        shop.add("rental_changes", **metadata, rental_id=rental_id, **values)


def _add_film_changes(
    shop: DatasetBuilder, dice: _RandomValueGenerator, keys: dict
) -> None:
    changed_ids = [*keys["film"][:20], *range(1000, 1010)]

    def generate_row_image() -> dict:
        return {
            "film_id": dice.maybe(dice.link(changed_ids)),
            "title": dice.maybe(dice.choice(TITLES)),
            "description": dice.choice(DESCRIPTIONS),
        }

    for seq in dice.keys(200):
        old_image = generate_row_image()
        new_image = {
            name: dice.choice([old_image[name], value])
            for name, value in generate_row_image().items()
        }
        shop.add(
            "film_changes",
            seq=seq,
            op=dice.choice(OPS),
            changed_at=dice.moment(),
            **{f"old_{name}": value for name, value in old_image.items()},
            **{f"new_{name}": value for name, value in new_image.items()},
            new_fields=dice.choice(FILM_FIELDS),
        )
