import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reelmart import open_tables, read_published
from reelmart.operators.changelog import IS_DELETED
from reelmart.operators.frames import create_literal_df
from reelmart.sources.publishing import OutputFolder
from tests.support.results import collect_by_key


@pytest.fixture
def folder(spark, output):
    return OutputFolder(spark, output)


def test_new_version_fully_replaces_previous_version(spark, folder, output):
    first_version = folder.publish({"a": spark.range(1), "b": spark.range(1)})
    folder.publish({"a": spark.range(2)}, note="second")
    current = read_published(spark, output)
    assert (current["a"].count(), "b" in current, current.labels) == (
        2,
        False,
        {"note": "second"},
    )
    assert first_version["a"].count() == 1


def test_publish_is_atomic_when_a_table_write_fails(spark, folder, output):
    failing_df = spark.range(1).select(F.raise_error("no luck").cast("int").alias("id"))
    with pytest.raises(PySparkException, match="no luck"):
        folder.publish({"a": spark.range(2), "b": failing_df})
    with pytest.raises(FileNotFoundError):
        read_published(spark, output)


def test_concurrent_publish_rejects_stale_draft(spark, folder):
    stale_draft = folder.draft()
    stale_draft.put("a", spark.range(1))
    folder.publish({"a": spark.range(2)})
    with pytest.raises(FileExistsError):
        stale_draft.publish()
    assert folder.current()["a"].count() == 2


def test_patches_apply_in_order_and_compact_only_near_base_table_size(spark, folder):
    expected = dict.fromkeys(range(100), -1)
    version = first_version = folder.publish(
        {"t": create_literal_df(spark, expected.items(), "id int, n int")}
    )

    def publish_patch(changes):
        draft = folder.draft(extending=version)
        draft.patch(
            "t",
            create_literal_df(spark, changes, f"id int, n int, {IS_DELETED} boolean"),
            ["id"],
        )
        expected.update({key: n for key, n, _ in changes})
        for key in (key for key, _, is_deleted in changes if is_deleted):
            del expected[key]
        return draft.publish()

    for n in range(9):
        version = publish_patch([(n, n, False), ((n + 6) % 11, None, True)])
        assert version.tables["t"].folder == first_version.tables["t"].folder
        assert len(version.tables["t"].patches) <= 2
    assert collect_by_key(folder.current()["t"], "id", "n") == expected
    version = publish_patch([(key, 0, False) for key in range(90, 120)])
    assert (
        not version.tables["t"].patches
        and collect_by_key(version["t"], "id", "n") == expected
    )


def test_retire_keeps_recent_versions_and_versions_from_other_runs(
    spark, folder, output
):
    other_run_version = OutputFolder(spark, output).publish({"a": spark.range(1)})
    versions = [folder.publish({"a": spark.range(size)}) for size in (2, 3, 4)]
    folder.retire(keep=2)
    assert (
        len(list(output.glob("a/*"))) == len(list(output.glob("_versions/*.json"))) == 3
    )
    assert [version["a"].count() for version in (other_run_version, *versions[1:])] == [
        1,
        3,
        4,
    ]


def test_superseded_excludes_current_version_and_in_progress_draft(spark, folder):
    old_version = folder.publish({"a": spark.range(1)})
    folder.publish({"a": spark.range(1)})
    folder.draft().put("a", spark.range(1))
    assert folder.superseded() == [f"{folder.path}/{old_version.tables['a'].folder}"]


def test_fingerprint_is_stable_until_published_tables_change(spark, awkward, folder):
    def get_fingerprint():
        return folder.current().as_tables(over=awkward).fingerprint(["store", "staff"])

    stores_df = open_tables(spark, awkward).store
    folder.publish({"store": stores_df})
    first = get_fingerprint()
    second = get_fingerprint()
    folder.publish({"store": stores_df.limit(1)})
    assert first == second != get_fingerprint()
