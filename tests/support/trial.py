"""Run queries on skewed tables and collect their plans and shuffle metrics from the event log.

This uses a separate Spark application because event logging cannot be enabled in a running one.
"""

import json
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmart import open_tables
from reelmart.registry import discover_queries
from reelmart.session import map_concurrently
from reelmart.sources.schema import CHANGELOG_SPECS, SNAPSHOT_SPECS
from reelmart.sources.spec import TableSpec
from tests.support import TEST_JVM_CONFIG

PARTITIONS = 16

# Spark's defaults, with size thresholds scaled down for the test tables: broadcast joins are
# disabled, and AQE can split any partition larger than twice the median size.
SPARK_CONFIG = {
    **TEST_JVM_CONFIG,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": (
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
    ),
    "spark.scheduler.listenerbus.eventqueue.capacity": "1000000",
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.shuffle.compress": "false",
}

# These columns are set to HOT_KEY in about a third of the rows.
SKEWED_COLUMNS = {
    "rental": ["customer_id", "inventory_id", "staff_id"],
    "payment": ["customer_id", "rental_id", "staff_id"],
    "inventory": ["film_id", "store_id"],
    "film_category": ["category"],
    "film_actor": ["actor_id"],
    "renter": ["store_id", "address_id"],
    "address": ["country"],
    "rental_changes": ["rental_id", "inventory_id", "customer_id"],
    "film_changes": ["old_film_id", "new_film_id"],
}
HOT_KEY = 5
# These columns are set to null in another third of the rows.
NULL_COLUMNS = {"payment": "rental_id", "film_actor": "film_id"}
QUERY_PROPERTY = "trial.query"

# Skip the two report suites, which only run reports that are already traced individually.
TRACED_QUERIES = sorted(
    discover_queries().keys() - {"business_analysis_run", "findings_report"}
)


@dataclass
class QueryTrace:
    """A query's physical plans and per-task shuffle read record counts, grouped by stage."""

    plans: set[str] = field(default_factory=set)
    stages: dict[int, list[int]] = field(default_factory=lambda: defaultdict(list))


def trace_queries(tables: Path, names: list[str], work: Path) -> dict[str, QueryTrace]:
    """Trace the named queries on a skewed copy of `tables`.

    Must be called in a process with no active Spark session.
    """
    (work / "events").mkdir()
    dirs = {
        "spark.eventLog.dir": f"{work}/events",
        "spark.checkpoint.dir": f"{work}/shared",
        "spark.sql.warehouse.dir": f"{work}/warehouse",
    }
    spark = (
        SparkSession.builder.master("local[*]")
        .config(map=SPARK_CONFIG | dirs)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    db = open_tables(spark, tables)
    queries = discover_queries()

    def write_skewed_table(spec: TableSpec) -> None:
        df = db[spec.name]
        for column in SKEWED_COLUMNS.get(spec.name, []):
            is_hot = (F.xxhash64(*spec.key, F.lit(column)) % 3 == 0) & F.col(
                column
            ).isNotNull()
            hot_value = F.lit(HOT_KEY).cast(spec.schema[column].dataType)
            df = df.withColumn(
                column, F.when(is_hot, hot_value).otherwise(F.col(column))
            )
        if spec.name in NULL_COLUMNS:
            column = NULL_COLUMNS[spec.name]
            keeps_value = F.abs(F.xxhash64(*spec.key, F.lit(column)) % 3) != 1
            df = df.withColumn(column, F.when(keeps_value, F.col(column)))
        df.repartition(8).write.parquet(f"{work}/tables/{spec.name}.parquet")

    def run_query(name: str) -> None:
        spark.sparkContext.setLocalProperty(QUERY_PROPERTY, name)
        queries[name](spark, work / "tables").write.format("noop").mode("append").save()

    map_concurrently(spark, write_skewed_table, (*SNAPSHOT_SPECS, *CHANGELOG_SPECS))
    map_concurrently(spark, run_query, names)
    spark.stop()
    return _read_traces(next((work / "events").glob("local-*")))


def _read_traces(event_log_path: Path) -> dict[str, QueryTrace]:
    traces = defaultdict(QueryTrace)
    plans = {}
    traces_by_stage = {}
    with event_log_path.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"].endswith("SQLExecutionStart"):
                plans[str(event["executionId"])] = event["physicalPlanDescription"]
            elif event["Event"] == "SparkListenerJobStart":
                trace = traces[event["Properties"].get(QUERY_PROPERTY)]
                trace.plans.add(
                    plans.get(event["Properties"].get("spark.sql.execution.id"), "")
                )
                traces_by_stage.update(dict.fromkeys(event["Stage IDs"], trace))
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                traces_by_stage[event["Stage ID"]].stages[event["Stage ID"]].append(
                    records_read
                )
    return dict(traces)
