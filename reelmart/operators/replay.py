"""Replay a changelog of inserts, updates and deletes, validating each against the current key state.

An edit's validity depends on earlier edits to the same keys. Keys linked by key changes form
connected components (the `family` column), which are replayed in parallel using only the keys.
Updates that keep their key do not change the state, so they are resolved afterwards with an as-of
lookup, regardless of how many affect one row.

The state of a key is stored in a `slot` struct:

- `since`: the sequence number of the last edit that changed the slot, or null;
- `origin`: the stable id (initial key or insert `seq`) of the row with this key, or null if none;
- `children`: the initial foreign key values of the child rows that now reference this key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.columns import first_matching_label
from reelmart.operators.components import connected_components
from reelmart.operators.frames import union_all
from reelmart.operators.windows import with_preceding_max, with_row_number
from reelmart.sources.scratch import materialize

# Components with more edits are replayed in multiple passes, so no task collects an unbounded list.
EDITS_PER_PASS = 1000

_ORIGIN = "struct<key: bigint, insert: bigint>"
_SLOT = (
    f"struct<since: bigint, key: bigint, origin: {_ORIGIN}, children: array<bigint>>"
)
_OUTCOME = (
    f"struct<seq: bigint, refusal: string, origin: {_ORIGIN}, slots: array<{_SLOT}>>"
)


def build_initial_slots(keys: DataFrame) -> DataFrame:
    """Build the initial `slot` for each `key` from its `has_row` and `has_children` flags."""
    origin = F.when(F.col("has_row"), row_origin_id(F.col("key"), F.lit(None)))
    children = F.when(F.col("has_children"), F.array("key")).otherwise(F.array())
    return keys.select(
        _slot_struct(F.lit(None), F.col("key"), origin, children).alias("slot")
    )


def row_origin_id(initial_key: Column, insert_seq: Column) -> Column:
    """Build a row id that is stable across key changes. One of the two arguments is null."""
    return F.struct(initial_key, insert_seq).cast(_ORIGIN)


def get_latest_slots(slots: DataFrame) -> DataFrame:
    """Return the latest `slot` for each `key`."""
    return slots.groupBy(F.col("slot.key").alias("key")).agg(
        F.max("slot").alias("slot")
    )


def replay_edits(edits: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each edit's result (`seq`, `refusal`, row `origin`) and the full slot history.

    `edits` has one row per `seq`, with `old_key` null for an insert and `new_key` null for a delete.
    An edit with `needs_other_row` set is rejected while the old key's original row is still in place.
    `slots` comes from `build_initial_slots` and must cover every key in `edits`. Key changes cascade
    to child rows, and a parent with child rows cannot be deleted.
    """
    is_same_key = F.col("old_key").eqNullSafe(F.col("new_key"))
    grouped_edits = materialize(_group_related_edits(edits.where(~is_same_key)))
    results = []
    for pass_index in range(1 + (grouped_edits.agg(F.max("pass")).first()[0] or 0)):
        outcomes = materialize(
            _replay_edit_groups(
                grouped_edits.where(F.col("pass") == pass_index),
                get_latest_slots(slots),
            )
        )
        results.append(outcomes.drop("slots"))
        slots = materialize(slots.union(outcomes.select(F.explode("slots"))))
    return (
        union_all(
            [*results, _resolve_same_key_updates(edits.where(is_same_key), slots)]
        ),
        slots,
    )


def _group_related_edits(edits: DataFrame) -> DataFrame:
    min_key = F.least("old_key", "new_key")
    max_key = F.greatest("old_key", "new_key")
    components = connected_components(
        edits.where(min_key < max_key).select(max_key, min_key).toDF("node", "parent")
    )
    labeled = edits.join(components, min_key == F.col("node"), "left")
    labeled = labeled.select(
        *edits.columns, F.coalesce("parent", min_key).alias("family")
    )
    numbered = with_row_number(labeled, "pass", ["seq"], ["family"])
    return numbered.withColumn("pass", F.floor((F.col("pass") - 1) / EDITS_PER_PASS))


def _replay_edit_groups(edits: DataFrame, current_slots: DataFrame) -> DataFrame:
    """Apply each component's edits to its slots in `seq` order and return one outcome per edit."""
    edits_by_key = edits.withColumn(
        "key", F.explode(F.array_compact(F.array("old_key", "new_key")))
    )
    edit_groups = (
        edits_by_key.join(materialize(current_slots), "key")
        .groupBy("family")
        .agg(
            F.collect_set(
                F.struct("seq", "old_key", "new_key", "needs_other_row")
            ).alias("edits"),
            F.collect_set("slot").cast(f"array<{_SLOT}>").alias("slots"),
        )
    )
    initial_state = F.struct(
        "slots", F.array().cast(f"array<{_OUTCOME}>").alias("outcomes")
    )
    return edit_groups.select(
        F.inline(
            F.aggregate(F.sort_array("edits"), initial_state, _apply_edit)["outcomes"]
        )
    )


def _apply_edit(state: Column, edit: Column) -> Column:
    def find_slot(side: str) -> Column:
        matches = F.filter(
            state["slots"], lambda slot: slot["key"] == edit[f"{side}_key"]
        )
        return F.get(matches, 0).alias(side)

    def update_state(outcome: Column) -> Column:
        changed_slots = outcome["slots"]
        unchanged_slots = F.filter(
            state["slots"],
            lambda slot: ~F.array_contains(changed_slots["key"], slot["key"]),
        )
        outcomes = F.concat(state["outcomes"], F.array(outcome))
        return F.struct(
            F.concat(unchanged_slots, changed_slots).alias("slots"),
            outcomes.alias("outcomes"),
        )

    # Each single-element `transform` binds its input to a lambda variable, so it is evaluated once.
    matched_slots = F.array(F.struct(find_slot("old"), find_slot("new")))
    return F.transform(
        F.transform(matched_slots, lambda slots: _edit_outcome(edit, slots)),
        update_state,
    )[0]


def _edit_outcome(edit: Column, matched_slots: Column) -> Column:
    old_slot = matched_slots["old"]
    new_slot = matched_slots["new"]
    seq = edit["seq"]
    rejection = _rejection_reason(edit, old_slot, new_slot)
    origin = F.coalesce(old_slot["origin"], row_origin_id(F.lit(None), seq))
    children = F.concat(
        F.coalesce(old_slot["children"], F.array()), new_slot["children"]
    )
    cleared_slot = _slot_struct(seq, old_slot["key"], F.lit(None), F.array())
    assigned_slot = _slot_struct(seq, new_slot["key"], origin, children)
    changed_slots = F.filter(
        F.array(cleared_slot, assigned_slot),
        lambda s: rejection.isNull() & s["key"].isNotNull(),
    )
    return F.struct(seq, rejection, origin, changed_slots).cast(_OUTCOME)


def _rejection_reason(
    edit: Column | Mapping[str, Column], old_slot: Column, new_slot: Column
) -> Column:
    is_key_change = ~edit["old_key"].eqNullSafe(edit["new_key"])
    return first_matching_label(
        [
            (edit["old_key"].isNotNull() & old_slot["origin"].isNull(), "key: unknown"),
            (
                edit["new_key"].isNull() & (F.size(old_slot["children"]) > 0),
                "key: held by child rows",
            ),
            (is_key_change & new_slot["origin"].isNotNull(), "key: taken"),
            (
                edit["needs_other_row"] & old_slot["since"].isNull(),
                "row: still breaks a limit",
            ),
        ]
    )


def _resolve_same_key_updates(updates: DataFrame, slots: DataFrame) -> DataFrame:
    """Validate each update that keeps its key against the latest preceding slot for that key."""
    slot_history = slots.withColumns(
        {"old_key": F.col("slot.key"), "seq": F.col("slot.since")}
    )
    matched = with_preceding_max(
        union_all([updates, slot_history]), "met", "slot", ["seq"], ["old_key"]
    )
    edit = {name: F.col(name) for name in updates.columns}
    rejection = _rejection_reason(edit, F.col("met"), F.col("met")).alias("refusal")
    return matched.where(F.isnull("slot")).select("seq", rejection, "met.origin")


def _slot_struct(
    since: Column, key: Column, origin: Column, children: Column
) -> Column:
    return F.struct(since, key, origin, children).cast(_SLOT)
