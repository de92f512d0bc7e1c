"""Source schemas: ten snapshot tables, the film search table and two changelogs."""

from decimal import Decimal

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from reelmart.sources.spec import Field, TableSpec, get_foreign_keys

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()

# Allowed values for a film's age rating and special features.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
SPECIAL_FEATURES = ("Trailers", "Commentaries", "Deleted Scenes", "Behind the Scenes")

LAST_UPDATE = Field("last_update", TIME)
PERSON_NAME = (
    Field("first_name", TEXT, max_length=45),
    Field("last_name", TEXT, max_length=45),
)
EMAIL = Field("email", TEXT, nullable=True, max_length=50)
ACTIVE = Field("active", BooleanType(), default=True)
CHANGELOG_HEADER = (Field("seq", ID), Field("op", TEXT), Field("changed_at", TIME))

FILM = TableSpec(
    "film",
    key=("film_id",),
    fields=(
        Field("film_id", ID),
        Field("title", TEXT, max_length=128),
        Field("description", TEXT, nullable=True),
        Field("release_year", INT, nullable=True),
        Field("language_id", ID, parent="language"),
        Field("original_language_id", ID, nullable=True, parent="language"),
        Field("rental_duration", INT, bounds=(0, 255), default=3),
        Field("rental_rate", DecimalType(4, 2), default=Decimal("4.99")),
        Field("length", INT, nullable=True, bounds=(0, 65535)),
        Field("replacement_cost", DecimalType(5, 2), default=Decimal("19.99")),
        Field("rating", TEXT, nullable=True, members=RATINGS, default="G"),
        Field(
            "special_features", ArrayType(TEXT), nullable=True, members=SPECIAL_FEATURES
        ),
        LAST_UPDATE,
    ),
)

FILM_CATEGORY = TableSpec(
    "film_category",
    key=("film_id", "category_id"),
    fields=(
        Field("film_id", ID, parent="film"),
        Field("category_id", ID, parent="category"),
        Field("category", TEXT, max_length=25),
        LAST_UPDATE,
    ),
)

# An actor without films has one row, with a null film_id.
FILM_ACTOR = TableSpec(
    "film_actor",
    key=("actor_id", "film_id"),
    fields=(
        Field("actor_id", ID, parent="actor"),
        Field("film_id", ID, nullable=True, parent="film"),
        *PERSON_NAME,
        LAST_UPDATE,
    ),
)

INVENTORY = TableSpec(
    "inventory",
    key=("inventory_id",),
    fields=(
        Field("inventory_id", ID),
        Field("film_id", ID, parent="film"),
        Field("store_id", ID, parent="store"),
        LAST_UPDATE,
    ),
)

RENTER = TableSpec(
    "renter",
    key=("customer_id",),
    fields=(
        Field("customer_id", ID),
        Field("store_id", ID, parent="store"),
        *PERSON_NAME,
        EMAIL,
        Field("address_id", ID, parent="address"),
        ACTIVE,
        Field("create_date", TIME),
        Field("last_update", TIME, nullable=True),
    ),
)

ADDRESS = TableSpec(
    "address",
    key=("address_id",),
    fields=(
        Field("address_id", ID),
        Field("address", TEXT, max_length=50),
        Field("address2", TEXT, nullable=True, max_length=50),
        Field("district", TEXT, max_length=20),
        Field("city_id", ID, parent="city"),
        Field("city", TEXT, max_length=50),
        Field("country_id", ID, parent="country"),
        Field("country", TEXT, max_length=50),
        Field("postal_code", TEXT, nullable=True, max_length=10),
        Field("phone", TEXT, max_length=20),
        Field("location", BinaryType()),
        LAST_UPDATE,
    ),
)

STAFF = TableSpec(
    "staff",
    key=("staff_id",),
    fields=(
        Field("staff_id", ID),
        *PERSON_NAME,
        Field("address_id", ID, parent="address"),
        Field("picture", BinaryType(), nullable=True),
        EMAIL,
        Field("store_id", ID, parent="store"),
        ACTIVE,
        Field("username", TEXT, max_length=16),
        Field("password", TEXT, nullable=True, max_length=40),
        LAST_UPDATE,
    ),
)

STORE = TableSpec(
    "store",
    key=("store_id",),
    unique=("manager_staff_id",),
    fields=(
        Field("store_id", ID),
        Field("manager_staff_id", ID, parent="staff"),
        Field("address_id", ID, parent="address"),
        LAST_UPDATE,
    ),
)

# A rental is open while its return_date is null.
RENTAL = TableSpec(
    "rental",
    key=("rental_id",),
    unique=("rental_date", "inventory_id", "customer_id"),
    dated_by="rental_date",
    fields=(
        Field("rental_id", ID),
        Field("rental_date", TIME),
        Field("inventory_id", ID, parent="inventory"),
        Field("customer_id", ID, parent="renter"),
        Field("return_date", TIME, nullable=True),
        Field("staff_id", ID, parent="staff"),
        LAST_UPDATE,
    ),
)

# The rental columns that a point-of-sale terminal can set.
RENTAL_VALUE_COLUMNS = (
    "rental_date",
    "inventory_id",
    "customer_id",
    "return_date",
    "staff_id",
)

PAYMENT = TableSpec(
    "payment",
    key=("payment_id",),
    dated_by="payment_date",
    fields=(
        Field("payment_id", ID),
        Field("customer_id", ID, parent="renter"),
        Field("staff_id", ID, parent="staff"),
        Field("rental_id", ID, nullable=True, parent="rental", cleared_on_delete=True),
        Field("amount", DecimalType(5, 2)),
        Field("payment_date", TIME),
        Field("last_update", TIME, nullable=True),
    ),
)

FILM_TEXT = TableSpec(
    "film_text",
    key=("film_id",),
    fields=(
        Field("film_id", ID),
        Field("title", TEXT, max_length=255),
        Field("description", TEXT, nullable=True),
    ),
)

# In both changelogs, rows may arrive late or more than once; redeliveries are exact duplicates.
RENTAL_CHANGES = TableSpec(
    "rental_changes",
    key=("seq",),
    fields=(
        *CHANGELOG_HEADER,
        Field("rental_id", ID, nullable=True),
        Field("rental_date", TIME, nullable=True),
        Field("inventory_id", ID, nullable=True),
        Field("customer_id", ID, nullable=True),
        Field("return_date", TIME, nullable=True),
        Field("staff_id", ID, nullable=True),
    ),
)

FILM_CHANGES = TableSpec(
    "film_changes",
    key=("seq",),
    fields=(
        *CHANGELOG_HEADER,
        Field("old_film_id", ID, nullable=True),
        Field("old_title", TEXT, nullable=True),
        Field("old_description", TEXT, nullable=True),
        Field("new_film_id", ID, nullable=True),
        Field("new_title", TEXT, nullable=True),
        Field("new_description", TEXT, nullable=True),
        Field("new_fields", TEXT, nullable=True),
    ),
)

# State tables that make the changelog jobs idempotent when rerun on their own output: the film
# changes already processed and, per rental, the last applied change and originating offline insert.
FILM_MARKS = TableSpec("film_marks", key=("seq",), fields=(Field("seq", ID),))
RENTAL_MARKS = TableSpec(
    "rental_marks",
    key=("rental_id",),
    fields=(
        Field("rental_id", ID),
        Field("last_seq", ID),
        Field("offline_seq", ID, nullable=True),
    ),
)

SNAPSHOT_SPECS = (
    FILM,
    FILM_CATEGORY,
    FILM_ACTOR,
    INVENTORY,
    RENTER,
    ADDRESS,
    STAFF,
    STORE,
    RENTAL,
    PAYMENT,
)
CHANGELOG_SPECS = (RENTAL_CHANGES, FILM_CHANGES)
SPECS = {
    spec.name: spec
    for spec in (*SNAPSHOT_SPECS, FILM_TEXT, *CHANGELOG_SPECS, FILM_MARKS, RENTAL_MARKS)
}
FOREIGN_KEYS = get_foreign_keys(SNAPSHOT_SPECS)
