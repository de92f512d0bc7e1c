"""Customer segmentation by recency, frequency and monetary value (RFM).

Only paid rentals are counted, and customers without any are excluded. Each score is the customer's
ntile bucket, ordered best first with ties broken by customer id.

Note the score direction. The existing reports give the best customers a score of 1, but the
segment rules and the forecast treat high scores as better, so their "Champions" are actually the
lowest-value customers. `scoring="as_written"` (the default) reproduces those reports;
`scoring="best_high"` inverts the scores so that the segment names are accurate.
"""

from dataclasses import dataclass
from datetime import date
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import first_matching_label, sum_columns
from reelmart.functions.dates import truncate_to_month
from reelmart.functions.money import from_cents, mean_amount, ratio, divide_rounded
from reelmart.operators.tiles import with_approximate_ntiles, with_ntiles
from reelmart.plans import facts
from reelmart.policy import SNAPSHOT_DATE
from reelmart.session import map_concurrently
from reelmart.sources.scratch import materialize
from reelmart.sources.tables import Source, Tables, open_tables

Scoring = Literal["as_written", "best_high"]
SCORE_COLUMNS = ("r_score", "f_score", "m_score")


@dataclass(frozen=True)
class Segment:
    """A named segment defined by an inclusive range for each RFM score."""

    name: str
    r: tuple[int, int]
    f: tuple[int, int]
    m: tuple[int, int]

    def admits(self) -> Column:
        """Return a predicate that is true when all three scores are within range."""
        r, f, m = map(F.col, SCORE_COLUMNS)
        return r.between(*self.r) & f.between(*self.f) & m.between(*self.m)


@dataclass(frozen=True)
class RfmModel:
    """RFM configuration: the ntile count, the frequency column and the segments in priority order."""

    tiles: int
    frequency: str
    segments: tuple[Segment, ...]


# Marketing's two segmentation models. Each customer is assigned to the first matching segment.
QUINTILE_MODEL = RfmModel(
    tiles=5,
    frequency="frequency",
    segments=(
        Segment("Champions", r=(4, 5), f=(4, 5), m=(4, 5)),
        Segment("Loyal Customers", r=(3, 5), f=(4, 5), m=(3, 5)),
        Segment("Potential Loyalists", r=(4, 5), f=(2, 3), m=(1, 5)),
        Segment("At Risk", r=(1, 2), f=(3, 5), m=(3, 5)),
        Segment("Hibernating", r=(1, 2), f=(1, 2), m=(1, 2)),
    ),
)
QUARTILE_MODEL = RfmModel(
    tiles=4,
    frequency="payments",
    segments=(
        Segment("Champions", r=(4, 4), f=(4, 4), m=(4, 4)),
        Segment("Loyal Customers", r=(3, 4), f=(3, 4), m=(3, 4)),
        Segment("Potential Loyalists", r=(3, 4), f=(1, 2), m=(1, 4)),
        Segment("At Risk", r=(1, 2), f=(3, 4), m=(3, 4)),
        Segment("Lost Customers", r=(1, 1), f=(1, 1), m=(1, 4)),
    ),
)
FALLBACK_SEGMENT = "Needs Attention"


def rfm_segments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    scoring: Scoring = "as_written",
) -> DataFrame:
    """Return each customer's RFM measures, quintile scores and segment, highest spend first."""
    scored_customers = tiled_customers(open_tables(spark, source), as_of)
    return (
        with_segment(scored_customers, scoring)
        .select(
            "customer_id",
            "customer_name",
            "email",
            "store_id",
            "recency_days",
            "frequency",
            from_cents("cents").alias("monetary"),
            *SCORE_COLUMNS,
            F.concat(*(F.col(score).cast("string") for score in SCORE_COLUMNS)).alias(
                "rfm_code"
            ),
            "rfm_segment",
        )
        .orderBy(F.desc("monetary"), F.desc("frequency"), "customer_id")
    )


def rfm_segment_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    scoring: Scoring = "as_written",
) -> DataFrame:
    """Return the size, average measures and revenue per quintile segment, highest revenue first."""
    return _segment_totals(
        open_tables(spark, source), as_of, scoring, QUINTILE_MODEL
    ).select(
        "rfm_segment",
        "customer_count",
        ratio("recency_days", "customer_count", 1).alias("avg_recency_days"),
        ratio(QUINTILE_MODEL.frequency, "customer_count", 1).alias("avg_rentals"),
        mean_amount("cents", "customer_count").alias("avg_spend"),
        from_cents("cents").alias("segment_revenue"),
    )


def rfm_quartile_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = SNAPSHOT_DATE,
    scoring: Scoring = "as_written",
) -> DataFrame:
    """Summarize segments for the management report: quartiles, with payment count as frequency."""
    return _segment_totals(
        open_tables(spark, source), as_of, scoring, QUARTILE_MODEL
    ).select(
        F.col("rfm_segment").alias("segment"),
        "customer_count",
        divide_rounded("recency_days", "customer_count")
        .cast("int")
        .alias("avg_recency_days"),
        ratio(QUARTILE_MODEL.frequency, "customer_count", 1).alias("avg_rentals"),
        mean_amount("cents", "customer_count").alias("avg_spend"),
        from_cents("cents").alias("total_revenue"),
    )


def rfm_segment_migration(
    spark: SparkSession,
    source: Source,
    *,
    since: date = date(2005, 8, 15),
    as_of: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Summarize customer segment transitions from `since` to `as_of`, with 5 as the best score.

    Each snapshot uses only the transactions before its date. Customers who appear only in the
    later snapshot have a `from_segment` of `New`.
    """
    db = open_tables(spark, source)
    measures = _compute_rfm_measures(facts.paid_rentals_as_of(db, [since, as_of])).drop(
        "active_months"
    )
    measures = materialize(measures.join(db.renter, "customer_id", "left_semi"))

    def compute_segments(snapshot_date: date) -> DataFrame:
        scored_customers = _with_scores(
            measures.where(F.col("as_of") == snapshot_date), QUINTILE_MODEL
        )
        return with_segment(scored_customers, "best_high").select(
            "customer_id", "rfm_segment", "cents"
        )

    previous_segments, current_segments = map_concurrently(
        spark, compute_segments, [since, as_of]
    )
    delta_cents = F.sum(F.col("cents") - F.col("earlier_cents"))
    return (
        current_segments.withColumnRenamed("rfm_segment", "to_segment")
        .join(
            previous_segments.toDF("customer_id", "from_segment", "earlier_cents"),
            "customer_id",
            "left",
        )
        .fillna({"from_segment": "New", "earlier_cents": 0})
        .groupBy("from_segment", "to_segment")
        .agg(
            F.count("*").alias("customers"),
            from_cents(delta_cents).alias("monetary_change"),
        )
    )


def rfm_scores_approx(
    spark: SparkSession, source: Source, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Score customers using approximate quintiles, with 1 as the best score.

    This avoids a global sort, and equal values always receive the same score.
    """
    measures = materialize_rfm_measures(open_tables(spark, source), as_of)
    return with_approximate_ntiles(
        measures, QUINTILE_MODEL.tiles, _score_sort_keys(QUINTILE_MODEL)
    ).select(
        "customer_id",
        "recency_days",
        "frequency",
        from_cents("cents").alias("monetary"),
        *SCORE_COLUMNS,
    )


def customer_measures(db: Tables, as_of: date) -> DataFrame:
    """Return customer details and RFM measures for each known customer with a paid rental.

    The measures are `recency_days`, `frequency` (rental count), `payments`, `cents` and
    `active_months`. The last requires an extra shuffle, which Spark prunes unless it is selected.
    """
    paid_rentals = facts.paid_rentals(db).withColumn("as_of", F.lit(as_of))
    return (
        _compute_rfm_measures(paid_rentals)
        .drop("as_of")
        .join(facts.customers(db), "customer_id")
    )


def materialize_rfm_measures(db: Tables, as_of: date) -> DataFrame:
    """Materialize only `customer_id` and the three RFM measures, for multi-pass algorithms."""
    measures = customer_measures(db, as_of)
    return materialize(
        measures.select("customer_id", "recency_days", "frequency", "cents")
    )


def tiled_customers(
    db: Tables,
    as_of: date,
    model: RfmModel = QUINTILE_MODEL,
    *,
    with_months: bool = False,
) -> DataFrame:
    """Return `customer_measures` with the three RFM scores (1 is best), cached per bundle."""
    # When reports share intermediate results, materializing one table with active_months is
    # cheaper than also materializing a second one without it.
    drop_cols = () if with_months or db.shares_work else ("active_months",)
    cache_key = (tiled_customers, as_of, drop_cols)
    measures = db.once(
        cache_key, lambda: materialize(customer_measures(db, as_of).drop(*drop_cols))
    )
    return db.once((*cache_key, model), lambda: _with_scores(measures, model))


def with_segment(
    scored_customers: DataFrame, scoring: Scoring, model: RfmModel = QUINTILE_MODEL
) -> DataFrame:
    """Add `rfm_segment` to the `tiled_customers` output, first inverting scores for `best_high`."""
    if scoring not in get_args(Scoring):
        raise ValueError(f"scoring must be one of {get_args(Scoring)}, not {scoring!r}")
    if scoring == "best_high":
        scored_customers = scored_customers.withColumns(
            {score: model.tiles + 1 - F.col(score) for score in SCORE_COLUMNS}
        )
    rules = [(segment.admits(), segment.name) for segment in model.segments]
    return scored_customers.withColumn(
        "rfm_segment", first_matching_label(rules, FALLBACK_SEGMENT)
    )


def _compute_rfm_measures(paid_rentals: DataFrame) -> DataFrame:
    return paid_rentals.groupBy("customer_id", "as_of").agg(
        F.datediff("as_of", F.max("rental_day")).alias("recency_days"),
        F.count("*").alias("frequency"),
        *sum_columns("payments", "cents"),
        F.count_distinct(truncate_to_month("rental_day")).alias("active_months"),
    )


def _with_scores(measures: DataFrame, model: RfmModel) -> DataFrame:
    return with_ntiles(measures, model.tiles, _score_sort_keys(model), "customer_id")


def _score_sort_keys(model: RfmModel) -> dict[str, Column]:
    """Map each score column to an ascending sort key that ranks the best customers first."""
    return dict(
        zip(
            SCORE_COLUMNS,
            (F.col("recency_days"), -F.col(model.frequency), -F.col("cents")),
        )
    )


def _segment_totals(
    db: Tables, as_of: date, scoring: Scoring, model: RfmModel
) -> DataFrame:
    return (
        with_segment(tiled_customers(db, as_of, model), scoring, model)
        .groupBy("rfm_segment")
        .agg(
            F.count("*").alias("customer_count"),
            *sum_columns("recency_days", model.frequency, "cents"),
        )
        .orderBy(F.desc("cents"), "rfm_segment")
    )
