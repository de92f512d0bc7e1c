"""Apply the catalogue change log atomically to `film`, its child tables and its search table."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.columns import failed_checks, first_matching_label, sum_columns
from reelmart.jobs.film_text import select_film_text
from reelmart.operators import constraints, replay
from reelmart.operators.conform import conform_json, json_keys
from reelmart.operators.frames import union_all
from reelmart.operators.keys import cascade_update
from reelmart.operators.windows import with_preceding_max
from reelmart.sources.publishing import DraftVersion, Output, OutputFolder
from reelmart.sources.schema import FILM, FILM_MARKS, FILM_TEXT, FOREIGN_KEYS
from reelmart.sources.scratch import materialize
from reelmart.sources.spec import get_referencing_keys
from reelmart.sources.tables import Source, Tables, open_tables

CHILD_COUNT_COLUMNS = {
    "inventory": "copies",
    "film_actor": "actors",
    "film_category": "categories",
}
FILM_VALUE_COLUMNS = [name for name in FILM.columns if name != "last_update"]
_JSON_FIELDS = [
    f
    for f in FILM.fields
    if f.name in FILM_VALUE_COLUMNS and f.name not in FILM_TEXT.columns
]


def film_changes_apply(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replay catalogue edits in `seq` order and return each film with its child row counts.

    An insert fills in defaults; an update sets id, title, description and any fields it specifies.
    Id changes cascade to child rows. An edit is rejected if its film does not exist, if it deletes
    a film that has child rows, or if the resulting row would be malformed, violate a constraint or
    duplicate another film's id.

    Published atomically: `film`, `inventory`, `film_actor`, `film_category`, `film_text`,
    `quarantine` (rejected edits with reasons) and `film_marks` (edits processed so far). A run on
    these tables skips processed edits, so a growing log can be applied incrementally.
    """
    db = open_tables(spark, source)
    folder = OutputFolder(spark, output)
    fingerprint = db.fingerprint([FILM.name, "film_changes", *CHILD_COUNT_COLUMNS])
    published = folder.current()
    if published.labels.get("inputs") != fingerprint:
        history = replay_catalogue(db)
        draft = folder.draft()
        history.write(draft, quarantine=history.refused())
        published = draft.publish(inputs=fingerprint)
    children_df = union_all(
        published[table].select("film_id", F.lit(1).alias(count_col))
        for table, count_col in CHILD_COUNT_COLUMNS.items()
    )
    counts_df = children_df.groupBy("film_id").agg(
        *sum_columns(*CHILD_COUNT_COLUMNS.values())
    )
    return (
        published[FILM.name]
        .join(counts_df, "film_id", "left")
        .fillna(0, [*CHILD_COUNT_COLUMNS.values()])
    )


@dataclass(frozen=True)
class CatalogueHistory:
    """Result of replaying the catalogue log. See `operators.replay` for `slots` and `origin`.

    `judged` holds each edit with its rejection `reasons`, if any. `versions` holds the initial
    state of each film the edits reference (with null `seq`), plus each accepted edit with the
    columns it `supplied`.
    """

    db: Tables
    judged: DataFrame
    versions: DataFrame
    slots: DataFrame

    def refused(self) -> DataFrame:
        """Return the original log records of rejected edits, with their rejection reasons."""
        log_df = self.db.film_changes.distinct()
        return log_df.join(
            self.judged.where(F.size("reasons") > 0).select("seq", "reasons"), "seq"
        )

    def write(self, draft: DraftVersion, **extra_tables: DataFrame) -> None:
        """Write the updated catalogue tables and any `extra_tables` to a draft version."""
        latest_slots_df = replay.get_latest_slots(self.slots)
        key_map_df = latest_slots_df.select(F.explode("slot.children"), "key").toDF(
            "old_key", "new_key"
        )
        key_map_df = materialize(key_map_df.where(F.col("old_key") != F.col("new_key")))
        affected_ids_df = self.slots.select(
            F.col("slot.key").alias("film_id")
        ).distinct()
        films_df = self.db.film.join(
            affected_ids_df, "film_id", "left_anti"
        ).unionByName(self._edited_films())
        child_tables = cascade_update(
            self.db, get_referencing_keys(FOREIGN_KEYS, FILM.name), key_map_df
        )
        processed_df = self.db.kept(FILM_MARKS).unionByName(self.judged.select("seq"))
        draft.put_all(
            {
                FILM.name: films_df,
                **child_tables,
                FILM_MARKS.name: processed_df,
                **extra_tables,
            }
        )
        draft.put(FILM_TEXT.name, select_film_text(draft[FILM.name]))

    def _edited_films(self) -> DataFrame:
        """Return the edited films with the latest supplied value of each column.

        `last_update` comes from the last edit that actually changed a value.
        """
        order_key = F.struct("seq")
        latest_values = (
            F.max_by(F.struct(name), F.when(_is_field_supplied(name), order_key))[
                name
            ].alias(name)
            for name in FILM_VALUE_COLUMNS
        )
        films_df = self.versions.groupBy("origin").agg(
            *latest_values, F.max("deletes").alias("deleted")
        )

        name_value_pairs = (
            F.struct(F.lit(name), F.to_json(F.struct(name)))
            for name in FILM_VALUE_COLUMNS
        )
        unpivoted = F.inline(F.array(*name_value_pairs)).alias("name", "value")
        values_df = self.versions.select(
            "origin", "seq", "last_update", "supplied", unpivoted
        )
        values_df = values_df.where(_is_field_supplied(F.col("name"))).drop("supplied")
        values_df = with_preceding_max(
            values_df, "before", F.struct("seq", "value"), ["seq"], ["origin", "name"]
        )
        last_update_df = (
            values_df.where(~F.col("value").eqNullSafe(F.col("before.value")))
            .groupBy("origin")
            .agg(F.max_by("last_update", order_key).alias("last_update"))
        )
        return (
            films_df.where(~F.col("deleted"))
            .join(last_update_df, "origin")
            .select(*FILM.columns)
        )


def replay_catalogue(db: Tables) -> CatalogueHistory:
    """Replay unprocessed edits, validating each against the table state as of its `seq`."""
    parsed_df = materialize(
        _parse_and_validate_edits(
            db.film_changes.join(db.kept(FILM_MARKS), "seq", "left_anti")
        )
    )
    valid_df = parsed_df.where(F.size("reasons") == 0)
    keys_df = valid_df.select(
        F.explode(F.array("old_key", "new_key")).alias("film_id")
    ).dropna()
    films_df = db.film.join(keys_df.distinct(), "film_id", "left_semi")
    films_df = materialize(films_df.withColumn("supplied", F.lit(FILM_VALUE_COLUMNS)))

    edits_df = materialize(_flag_unresolved_violations(valid_df, films_df))
    outcomes_df, slots_df = replay.replay_edits(
        edits_df, materialize(_get_initial_slots(db, keys_df))
    )
    reasons = F.array_compact(F.array_append("reasons", F.col("refusal")))
    processed_df = materialize(
        parsed_df.join(outcomes_df, "seq", "left").withColumn("reasons", reasons)
    )
    accepted_df = processed_df.where(F.size("reasons") == 0).withColumn(
        "deletes", F.isnull("new_key")
    )
    existing_df = films_df.withColumns(
        {
            "origin": replay.row_origin_id(F.col("film_id"), F.lit(None)),
            "deletes": F.lit(False),
        }
    )
    return CatalogueHistory(
        db, processed_df, union_all([existing_df, accepted_df]), slots_df
    )


def _is_field_supplied(name: str | Column) -> Column:
    return F.array_contains("supplied", name)


def _build_film_rules() -> list[constraints.Rule]:
    return [
        *constraints.build_domain_rules(FILM),
        *constraints.build_not_null_rules(FILM.fields),
    ]


def _parse_and_validate_edits(log_df: DataFrame) -> DataFrame:
    """Deduplicate edits, parse them into film columns and add `reasons` from stateless checks."""
    is_insert = F.col("op") == "insert"
    is_delete = F.col("op") == "delete"
    edits_df = log_df.where(F.col("op").isin("insert", "update", "delete")).select(
        "seq",
        "op",
        F.when(~is_insert, F.col("old_film_id")).alias("old_key"),
        F.when(~is_delete, F.col("new_film_id")).alias("new_key"),
        *(F.col(f"new_{name}").alias(name) for name in FILM_TEXT.columns),
        F.col("changed_at").alias("last_update"),
        F.when(~is_delete, F.col("new_fields")).alias("new_fields"),
    )
    updated_fields = F.concat(F.lit(FILM_TEXT.columns), json_keys("new_fields"))
    supplied = first_matching_label(
        [(is_insert, F.lit(FILM_VALUE_COLUMNS)), (is_delete, F.array())], updated_fields
    )
    checks = [(~is_insert & F.isnull("old_key"), "key: unknown")] + [
        (
            _is_field_supplied(rule.column) & rule.is_broken,
            f"{rule.column}: {rule.name}",
        )
        for rule in _build_film_rules()
    ]
    reasons = F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(
        failed_checks(checks)
    )
    return (
        conform_json(edits_df.distinct(), "new_fields", _JSON_FIELDS)
        .withColumn("supplied", supplied)
        .withColumn("reasons", reasons)
        .drop("op", "new_fields")
    )


def _flag_unresolved_violations(edits_df: DataFrame, films_df: DataFrame) -> DataFrame:
    """Set `needs_other_row` on updates that would leave an existing film violating a constraint.

    Updates to such a film are rejected until one replaces all its invalid values, so its id cannot
    change before then. An accepted edit never leaves a violation.
    """
    violations = failed_checks(
        (rule.is_broken, rule.column) for rule in _build_film_rules()
    ).alias("faults")
    is_invalid = reduce(or_, (rule.is_broken for rule in _build_film_rules()))
    invalid_films_df = films_df.where(is_invalid).select(
        F.col("film_id").alias("old_key"), violations
    )
    fixes_all = F.size(F.array_except("faults", "supplied")) == 0
    updates_df = edits_df.where(F.col("new_key").isNotNull()).join(
        invalid_films_df, "old_key"
    )
    first_fix_df = (
        updates_df.where(fixes_all & (F.col("old_key") == F.col("new_key")))
        .groupBy("old_key")
        .agg(F.min("seq").alias("mended_at"))
    )
    is_before_fix = F.coalesce(F.col("seq") < F.col("mended_at"), F.lit(True))
    flagged_df = updates_df.join(first_fix_df, "old_key", "left").where(
        ~fixes_all & is_before_fix
    )
    return (
        edits_df.select("seq", "old_key", "new_key")
        .join(
            flagged_df.select("seq", F.lit(True).alias("needs_other_row")),
            "seq",
            "left",
        )
        .fillna(False)
    )


def _get_initial_slots(db: Tables, keys_df: DataFrame) -> DataFrame:
    child_dfs = [db[name] for name in CHILD_COUNT_COLUMNS]
    dfs_by_flag = {
        "is_named": [keys_df],
        "has_row": [db.film],
        "has_children": child_dfs,
    }
    occurrences_df = union_all(
        df.select(F.col("film_id").alias("key"), F.lit(True).alias(flag))
        for flag, dfs in dfs_by_flag.items()
        for df in dfs
    )
    key_flags_df = occurrences_df.groupBy("key").agg(
        *((F.count(flag) > 0).alias(flag) for flag in dfs_by_flag)
    )
    return replay.build_initial_slots(key_flags_df.where("is_named"))
