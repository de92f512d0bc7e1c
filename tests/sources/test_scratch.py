from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelmart import open_tables
from reelmart.plans import facts
from reelmart.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def make_unconfigured_session(master: str):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert get_first_input_file(materialized_df).is_relative_to(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_shared_folder_is_required_except_in_local_mode():
    assert get_checkpoint_folder(make_unconfigured_session("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_folder(make_unconfigured_session("yarn"))


def test_short_lived_scratch_drops_only_its_own_tables(spark):
    before = get_first_input_file(materialize(spark.range(3)))
    with short_lived_scratch(spark):
        inside = get_first_input_file(materialize(spark.range(3)))
        assert inside.exists()
    after = get_first_input_file(materialize(spark.range(3)))
    assert (before.exists(), inside.exists(), after.exists()) == (True, False, True)


def test_shared_step_is_materialized_once_and_only_when_enabled(spark, awkward):
    db = open_tables(spark, awkward)
    assert get_first_input_file(facts.paid_rentals(db)).is_relative_to(awkward)
    caching_db = db.sharing_work()
    assert facts.paid_rentals(caching_db) is facts.paid_rentals(caching_db)
    assert not get_first_input_file(facts.paid_rentals(caching_db)).is_relative_to(
        awkward
    )
