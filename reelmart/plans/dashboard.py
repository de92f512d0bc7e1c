"""Executive KPI dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import from_cents, mean_amount, ratio
from reelmart.operators.frames import union_all
from reelmart.plans import facts
from reelmart.sources.tables import Source, open_tables


def kpi_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return eleven KPIs as (`metric`, `value`) rows, scanning each table once.

    The two averages divide by the number of customers who paid or rented, not by all accounts.
    """
    db = open_tables(spark, source)
    row_count = F.count("*")
    active_count = F.count_if("active")
    return union_all(
        [
            _unpivot_metrics(db.film, {"Total Films": row_count}),
            _unpivot_metrics(
                db.renter,
                {"Total Customers": row_count, "Active Customers": active_count},
            ),
            _unpivot_metrics(
                facts.rentals_per_customer(db),
                {
                    "Total Rentals": F.zeroifnull(F.sum("rentals")),
                    "Unreturned Rentals": F.zeroifnull(F.sum("open_rentals")),
                    "Avg Rentals per Customer": ratio(F.sum("rentals"), row_count, 1),
                },
            ),
            _unpivot_metrics(
                facts.spend_per_payer(db),
                {
                    "Total Revenue ($)": from_cents(F.sum("cents")),
                    "Avg Revenue per Customer ($)": mean_amount(
                        F.sum("cents"), row_count
                    ),
                },
            ),
            _unpivot_metrics(
                db.film_actor, {"Total Actors": F.count_distinct("actor_id")}
            ),
            _unpivot_metrics(
                db.film_category, {"Film Categories": F.count_distinct("category_id")}
            ),
            _unpivot_metrics(db.store, {"Number of Stores": row_count}),
        ]
    )


def _unpivot_metrics(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Compute global aggregates and unpivot them into one row per metric."""
    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"), value.cast("decimal(18,2)").alias("value")
        )
        for metric, value in aggregates.items()
    )
    return df.agg(F.array(*metric_structs).alias("figures")).select(F.inline("figures"))
