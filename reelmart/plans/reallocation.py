"""Recommendations for transferring idle inventory to stores with unmet demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.columns import sum_columns
from reelmart.functions.dates import timestamp_ntz_literal, in_time_range
from reelmart.functions.money import mean_amount, divide_truncated, to_wide_decimal
from reelmart.operators.allocation import allocate
from reelmart.operators.changelog import latest_per_key
from reelmart.operators.frames import union_all
from reelmart.operators.windows import aggregate_over_preceding, with_row_number
from reelmart.plans import facts
from reelmart.policy import SNAPSHOT_DATE
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

_TRANSFER_COLUMNS = [
    "from_store_id",
    "to_store_id",
    "demand_rentals",
    "demand_revenue_per_copy",
]


def inventory_reallocation(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    recent_days: int = 90,
    min_rentals: int = 3,
) -> DataFrame:
    """Return one row per copy to transfer, with its origin, destination and destination demand.

    A copy is idle if it is in stock and was not rented in the `recent_days` before `as_of`.
    A store's target stock of a film is proportional to its share of the film's recent rentals.
    Stores above target send idle copies to stores that have at least `min_rentals` and a shortfall
    larger than their own idle stock, highest revenue per copy first. A second pass allocates the
    remaining idle copies by category, counting a film in each of its categories. `basis` identifies
    the pass; the `demand_` columns describe that film or `category` at the destination store.

    A copy is transferred at most once, and never to a store with an idle copy of the same film,
    so no store both sends and receives the same film.
    """
    db = open_tables(spark, source)
    copies = materialize(_recent_copy_activity(db, as_of, recent_days))
    film_transfers = materialize(
        _plan_transfers(copies, copies, "film_id", min_rentals)
    )
    updated_stock = copies.join(
        film_transfers.select("inventory_id", "to_store_id"), "inventory_id", "left"
    ).select(
        "inventory_id",
        "film_id",
        "categories",
        F.coalesce("to_store_id", "store_id").alias("store_id"),
        (F.col("idle") & F.isnull("to_store_id")).alias("idle"),
    )
    stock, demand = (
        df.withColumn("category", F.explode("categories"))
        for df in (updated_stock, copies)
    )
    idle_locations = copies.where("idle").select(
        "film_id", F.col("store_id").alias("to_store_id")
    )
    candidates = (
        _plan_transfers(stock, demand, "category", min_rentals)
        .join(idle_locations.distinct(), ["film_id", "to_store_id"], "left_anti")
        .withColumn("merit", F.struct("demand_revenue_per_copy", "category"))
    )
    category_transfers = latest_per_key(candidates, ["inventory_id"], "merit")
    transfers_by_basis = {"film": film_transfers, "category": category_transfers}
    transfers = union_all(
        df.withColumn("basis", F.lit(basis)) for basis, df in transfers_by_basis.items()
    )
    return transfers.select(
        "inventory_id", "film_id", "category", *_TRANSFER_COLUMNS, "basis"
    )


def _recent_copy_activity(db: Tables, as_of: date, recent_days: int) -> DataFrame:
    """Return recent `rentals`, `cents` and an `idle` flag per copy with a known film and store.

    Only payments within the lookback window are read.
    """
    start_date = as_of - timedelta(recent_days)
    recent_db = db.replacing(payment=db.dated("payment", start=start_date, end=as_of))
    is_recent = in_time_range("rental_date", start_date, as_of)
    is_unreturned = F.coalesce(
        F.col("return_date") >= timestamp_ntz_literal(as_of), F.lit(True)
    )
    activity = (
        db.rental.where(
            is_recent
            | (is_unreturned & (F.col("rental_date") < timestamp_ntz_literal(as_of)))
        )
        .join(facts.payment_totals_per_rental(recent_db), "rental_id", "left")
        .groupBy("inventory_id")
        .agg(
            F.count_if(is_recent).alias("rentals"),
            F.sum(F.when(is_recent, F.col("cents"))).alias("cents"),
        )
    )
    categories = db.film_category.groupBy("film_id").agg(
        F.collect_set("category").alias("categories")
    )
    # Materialize: Spark cannot split a skewed film_id partition in a join against an aggregation.
    films = materialize(db.film.select("film_id").join(categories, "film_id", "left"))
    return (
        facts.copies(db)
        .join(db.store, "store_id", "left_semi")
        .join(films, "film_id")
        .join(activity, "inventory_id", "left")
        .withColumn("idle", F.isnull("rentals"))
        .fillna(0, ["rentals", "cents"])
    )


def _plan_transfers(
    stock: DataFrame, demand: DataFrame, group_col: str, min_rentals: int
) -> DataFrame:
    """Return transfers that rebalance each store's film or category stock toward its demand share."""
    store_keys = [group_col, "store_id"]
    imbalances = materialize(
        _with_allocation_offsets(
            _compute_stock_imbalance(stock, demand, group_col, min_rentals), group_col
        )
    )
    surplus_stores = imbalances.where(F.col("offered") > 0).select(
        *store_keys, "offered", "offered_before"
    )
    copy_cols = list(dict.fromkeys(["inventory_id", "film_id", group_col]))
    idle_copies = stock.where("idle").select(*copy_cols, "store_id")
    supply = (
        with_row_number(
            idle_copies.join(surplus_stores, store_keys),
            "turn",
            ["inventory_id"],
            store_keys,
        )
        .where(F.col("turn") <= F.col("offered"))
        .withColumn("slot", F.col("offered_before") + F.col("turn"))
    )
    shortfalls = imbalances.where(F.col("wanted") > 0).select(
        group_col,
        "wanted",
        "claimed_before",
        F.col("store_id").alias("to_store_id"),
        F.col("rentals").alias("demand_rentals"),
        F.col("revenue_per_copy").alias("demand_revenue_per_copy"),
    )
    transfers = allocate(supply, shortfalls, group_col).withColumnRenamed(
        "store_id", "from_store_id"
    )
    return transfers.select(*copy_cols, *_TRANSFER_COLUMNS)


def _compute_stock_imbalance(
    stock: DataFrame, demand: DataFrame, group_col: str, min_rentals: int
) -> DataFrame:
    """Compute the idle surplus (`offered`) or shortfall (`wanted`) per group and store."""
    stock_counts = stock.select(
        group_col, "store_id", F.lit(1).alias("copies"), F.col("idle").cast("int")
    )
    demand_counts = demand.where(F.col("rentals") > 0).select(
        group_col, "store_id", "rentals", "cents"
    )
    group_window = Window.partitionBy(group_col)
    scaled_surplus = to_wide_decimal("copies") * to_wide_decimal(
        "all_rentals"
    ) - to_wide_decimal("all_copies") * to_wide_decimal("rentals")
    can_receive = F.col("rentals") >= min_rentals
    if group_col == "film_id":
        can_receive &= F.col("idle") == 0
    return (
        union_all([stock_counts, demand_counts])
        .where(F.col(group_col).isNotNull())
        .groupBy(group_col, "store_id")
        .agg(*sum_columns("copies", "idle", "rentals", "cents"))
        .withColumns(
            {
                "all_copies": F.sum("copies").over(group_window),
                "all_rentals": F.sum("rentals").over(group_window),
            }
        )
        .withColumn(
            "spare", F.zeroifnull(divide_truncated(scaled_surplus, "all_rentals"))
        )
        .select(
            group_col,
            "store_id",
            "rentals",
            mean_amount("cents", F.greatest("copies", F.lit(1))).alias(
                "revenue_per_copy"
            ),
            F.greatest(F.least("spare", "idle"), F.lit(0)).alias("offered"),
            F.greatest(
                F.when(can_receive, -F.col("spare") - F.col("idle")), F.lit(0)
            ).alias("wanted"),
        )
    )


def _with_allocation_offsets(imbalances: DataFrame, group_col: str) -> DataFrame:
    """Add cumulative surplus and shortfall offsets within each group.

    Senders are ordered by ascending revenue per copy and receivers by descending. As in the
    upstream windows, each partition has one row per store regardless of the number of copies.
    """
    sender_order = ["revenue_per_copy", "store_id"]
    receiver_order = [F.desc("revenue_per_copy"), "store_id"]
    group_window = Window.partitionBy(group_col)
    return imbalances.withColumns(
        {
            "offered_before": F.zeroifnull(
                aggregate_over_preceding(F.sum("offered"), sender_order, [group_col])
            ),
            "claimed_before": F.zeroifnull(
                aggregate_over_preceding(F.sum("wanted"), receiver_order, [group_col])
            ),
            "moves": F.least(
                F.sum("offered").over(group_window), F.sum("wanted").over(group_window)
            ),
        }
    ).where((F.col("moves") > 0) & (F.col("offered") + F.col("wanted") > 0))
