"""Daily close: apply both change logs and compute each day's stock and late-return metrics.

A run that closes multiple days applies their changes and writes the tables once. Daily metrics
are derived from the validity intervals of each film, rental and allowed rental duration.
"""

from datetime import date, timedelta
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import sum_columns
from reelmart.functions.dates import truncate_to_day
from reelmart.jobs.catalogue_edits import CatalogueHistory, replay_catalogue
from reelmart.jobs.rental_changes import RentalChangeSet, judge_till_changes
from reelmart.operators.changelog import IS_DELETED, latest_per_key
from reelmart.operators.frames import constant_array, create_literal_df, union_all
from reelmart.plans import facts
from reelmart.session import map_concurrently
from reelmart.sources.publishing import Output, OutputFolder
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables

METRIC_COLUMNS = [
    "total_films",
    "unstocked_films",
    "total_rentals",
    "unreturned_rentals",
    "overdue_rentals",
    "late_returns",
]
DAILY_METRICS_SCHEMA = (
    f"close_date date, {', '.join(f'{name} bigint' for name in METRIC_COLUMNS)}"
)

# Offline checkout ids start far above any point-of-sale id, so they never need to be reassigned.
OFFLINE_ID_OFFSET = 2**62

# Sentinels for unbounded intervals, in days since the Unix epoch; beyond any date or due date.
_EVER_SINCE, _FOR_EVER = -(2**40), 2**40


def daily_close_run(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    last_day: date | None = None,
) -> DataFrame:
    """Close each day in the change logs through `last_day` and return metrics for all closed days.

    A day includes each log's rows up to its watermark: the highest `seq` dated on or before it.
    The run resumes from the tables in `output`, and late-arriving rows for a closed day count
    towards the next close. An overdue rental is still unreturned after its due date; a late return
    was returned after it.

    Published atomically: the tables of `film_changes_apply` and `rental_changes_apply`,
    `daily_figures`, and `film_quarantine` and `rental_quarantine` with the `close_date` of each
    rejected change.
    """
    folder = OutputFolder(spark, output)
    previous = folder.current()
    db = previous.as_tables(over=source)
    closed_through = previous.labels.get("closed_through")
    first_day = (
        date.fromisoformat(closed_through) + timedelta(1)
        if closed_through
        else date.min
    )
    watermarks = {
        name: _get_daily_watermarks(db[name], last_day)
        for name in ("film_changes", "rental_changes")
    }
    days = sorted(
        {
            day
            for seq_by_day in watermarks.values()
            for day in seq_by_day
            if day >= first_day
        }
    )
    if not days:
        return previous.get("daily_figures", DAILY_METRICS_SCHEMA).orderBy("close_date")

    film_close_date, rental_close_date = (
        _assign_close_date(seq_by_day, days[0]) for seq_by_day in watermarks.values()
    )
    db = db.replacing(
        film_changes=db.film_changes.where(film_close_date.isNotNull()),
        rental_changes=db.rental_changes.where(rental_close_date.isNotNull()),
    )
    steps = [replay_catalogue, partial(judge_till_changes, ids_above=OFFLINE_ID_OFFSET)]
    catalogue, rental_changes = map_concurrently(spark, lambda step: step(db), steps)
    inventory_map_df = materialize(
        _map_inventory_to_films(db, catalogue, film_close_date)
    )
    rentals_df = _build_rental_intervals(rental_changes, rental_close_date)
    intervals_df = union_all(
        [
            _build_film_count_intervals(
                db, catalogue, inventory_map_df, film_close_date
            ),
            _build_rental_count_intervals(rentals_df),
            _build_overdue_intervals(
                db,
                rentals_df,
                _build_duration_intervals(
                    db, catalogue, inventory_map_df, film_close_date
                ),
            ),
        ]
    )
    outputs = {
        "daily_figures": _aggregate_daily_metrics(intervals_df, days),
        "film_quarantine": catalogue.refused().withColumn(
            "close_date", film_close_date
        ),
        "rental_quarantine": rental_changes.refused.withColumn(
            "close_date", rental_close_date
        ),
    }
    for name, key in zip(outputs, ("close_date", "seq", "seq"), strict=True):
        if name in previous:
            outputs[name] = previous[name].unionByName(
                outputs[name].join(previous[name], key, "left_anti")
            )
    draft = folder.draft(extending=previous)
    writers = [
        lambda: catalogue.write(draft),
        lambda: rental_changes.write(draft, **outputs),
    ]
    map_concurrently(spark, lambda write: write(), writers)
    published = draft.publish(closed_through=days[-1].isoformat())
    return published["daily_figures"].orderBy("close_date")


def _get_daily_watermarks(log_df: DataFrame, last_day: date | None) -> dict[date, int]:
    """Map each date in a change log to the highest `seq` dated on or before it.

    Collects only one row per date to the driver.
    """
    daily_max_seqs = sorted(
        log_df.groupBy(truncate_to_day("changed_at")).agg(F.max("seq")).collect()
    )
    days = [day for day, _ in daily_max_seqs if day <= (last_day or date.max)]
    return dict(zip(days, accumulate((seq for _, seq in daily_max_seqs), max)))


def _assign_close_date(watermarks: dict[date, int], first_open_day: date) -> Column:
    """Return the first open day whose watermark covers a row's `seq`; null if none does yet."""
    entries = [
        {"day": max(day, first_open_day).isoformat(), "seq": seq}
        for day, seq in watermarks.items()
    ]
    watermark_array = constant_array(entries, "struct<day: date, seq: bigint>")
    return F.get(
        F.filter(watermark_array, lambda entry: entry["seq"] >= F.col("seq")), 0
    )["day"]


def _valid_from_day(close_date: Column) -> Column:
    return F.coalesce(F.unix_date(close_date), F.lit(_EVER_SINCE)).alias("since")


def _add_validity_end(versions_df: DataFrame, key: str) -> DataFrame:
    """Set `until` to the start of the key's next version. Assumes at most one per key per day."""
    next_start = F.lead("since", default=_FOR_EVER).over(
        Window.partitionBy(key).orderBy("since")
    )
    return versions_df.withColumn("until", next_start)


def _map_inventory_to_films(
    db: Tables, catalogue: CatalogueHistory, close_date: Column
) -> DataFrame:
    """Map each initial inventory `film_id` referenced by an edit to its film's `origin`.

    `since` is the day the mapping takes effect. It never ends, because a film with inventory can
    change its id but cannot be deleted.
    """
    links_df = catalogue.slots.where(F.col("slot.origin").isNotNull()).select(
        F.explode("slot.children").alias("film_id"),
        "slot.origin",
        F.col("slot.since").alias("seq"),
    )
    earliest_df = links_df.groupBy("film_id", "origin").agg(
        F.min(_valid_from_day(close_date)).alias("since")
    )
    return earliest_df.join(
        db.inventory.select("film_id").distinct(), "film_id", "left_semi"
    )


def _build_film_count_intervals(
    db: Tables,
    catalogue: CatalogueHistory,
    inventory_map_df: DataFrame,
    close_date: Column,
) -> DataFrame:
    stocked_df = db.inventory.select(
        "film_id", F.lit(0).alias("unstocked_films")
    ).distinct()
    existing_df = db.film.join(stocked_df, "film_id", "left").select(
        F.lit(_EVER_SINCE).alias("since"),
        F.lit(1).alias("total_films"),
        F.coalesce("unstocked_films", F.lit(1)).alias("unstocked_films"),
    )
    count_delta = F.isnull("old_key").cast("int") - F.isnull("new_key").cast("int")
    deltas_df = catalogue.versions.where(F.col("seq").isNotNull()).select(
        _valid_from_day(close_date),
        count_delta.alias("total_films"),
        count_delta.alias("unstocked_films"),
    )
    newly_stocked_df = (
        inventory_map_df.groupBy("origin")
        .agg(F.min("since").alias("since"))
        .where(F.col("since") > _EVER_SINCE)
        .select("since", F.lit(-1).alias("unstocked_films"))
    )
    return union_all([existing_df, deltas_df, newly_stocked_df]).withColumn(
        "until", F.lit(_FOR_EVER)
    )


def _build_duration_intervals(
    db: Tables,
    catalogue: CatalogueHistory,
    inventory_map_df: DataFrame,
    close_date: Column,
) -> DataFrame:
    """Return the validity intervals of `rental_duration` for each initial inventory `film_id`."""
    versions_df = catalogue.versions.where(
        F.array_contains("supplied", "rental_duration")
    ).select(
        "origin",
        _valid_from_day(close_date),
        F.struct("seq").alias("moment"),
        "rental_duration",
    )
    daily_df = _add_validity_end(
        latest_per_key(versions_df, ["origin", "since"], "moment"), "origin"
    )
    edited_df = daily_df.join(
        inventory_map_df.withColumnRenamed("since", "held_since"), "origin"
    ).select(
        "film_id",
        "rental_duration",
        F.greatest("since", "held_since").alias("since"),
        "until",
    )
    unchanged_df = db.film.join(inventory_map_df, "film_id", "left_anti").select(
        "film_id", "rental_duration", F.lit(_EVER_SINCE), F.lit(_FOR_EVER)
    )
    return materialize(edited_df.union(unchanged_df))


def _build_rental_intervals(
    rental_changes: RentalChangeSet, close_date: Column
) -> DataFrame:
    """Return every version of every rental with its validity interval [`since`, `until`)."""
    state_cols = ["inventory_id", "rental_date", "return_date"]
    changes_df = rental_changes.valid.select(
        "rental_id", _valid_from_day(close_date), "seq", IS_DELETED, *state_cols
    )
    daily_df = latest_per_key(changes_df, ["rental_id", "since"], "seq")
    daily_df = materialize(_add_validity_end(daily_df, "rental_id"))
    first_change_df = daily_df.groupBy("rental_id").agg(F.min("since").alias("until"))
    existing_df = rental_changes.db.rental.join(
        first_change_df, "rental_id", "left"
    ).select(
        *state_cols,
        F.lit(_EVER_SINCE).alias("since"),
        F.coalesce("until", F.lit(_FOR_EVER)).alias("until"),
    )
    return existing_df.unionByName(
        daily_df.where(~F.col(IS_DELETED)).select(*existing_df.columns)
    )


def _build_rental_count_intervals(rentals_df: DataFrame) -> DataFrame:
    is_unreturned = F.isnull("return_date").cast("int").alias("unreturned_rentals")
    return rentals_df.select(
        "since", "until", F.lit(1).alias("total_rentals"), is_unreturned
    )


def _build_overdue_intervals(
    db: Tables, rentals_df: DataFrame, durations_df: DataFrame
) -> DataFrame:
    terms_df = durations_df.withColumnsRenamed(
        {"since": "terms_since", "until": "terms_until"}
    )
    is_unreturned = F.isnull("return_date")
    due_day = F.unix_date(truncate_to_day("rental_date")).cast("bigint") + F.col(
        "rental_duration"
    )
    return rentals_df.join(
        facts.copies(db).join(terms_df, "film_id"), "inventory_id"
    ).select(
        F.greatest("since", "terms_since", F.when(is_unreturned, due_day + 1)).alias(
            "since"
        ),
        F.least("until", "terms_until").alias("until"),
        is_unreturned.cast("int").alias("overdue_rentals"),
        (facts.days_kept() > F.col("rental_duration"))
        .cast("int")
        .alias("late_returns"),
    )


def _aggregate_daily_metrics(intervals_df: DataFrame, days: list[date]) -> DataFrame:
    """Sum each metric over the intervals that contain each day.

    The unpartitioned window processes only one row per date.
    """
    first_day, last_day = (
        F.unix_date(F.lit(day)).cast("bigint") for day in (days[0], days[-1])
    )
    since = F.greatest("since", first_day)
    until = F.least("until", last_day + 1)
    boundaries = F.explode(F.create_map(since, F.lit(1), until, F.lit(-1))).alias(
        "day", "sign"
    )
    deltas_df = intervals_df.where(since < until).select(boundaries, *METRIC_COLUMNS)
    deltas_df = deltas_df.select(
        "day", *((F.col("sign") * F.col(name)).alias(name) for name in METRIC_COLUMNS)
    )
    close_dates_df = create_literal_df(
        intervals_df.sparkSession,
        [[day.isoformat()] for day in days],
        "close_date date",
    )
    close_dates_df = close_dates_df.withColumn("day", F.unix_date("close_date"))
    running_totals = (
        F.sum(name).over(Window.orderBy("day")).alias(name) for name in METRIC_COLUMNS
    )
    return (
        union_all([deltas_df, close_dates_df])
        .groupBy("day")
        .agg(F.max("close_date").alias("close_date"), *sum_columns(*METRIC_COLUMNS))
        .select("close_date", *running_totals)
        .where(F.col("close_date").isNotNull())
    )
