import pytest

from reelmart.session import default_settings, map_concurrently


def test_default_settings_keep_existing_config_and_reset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("reelmart.chosen", "own")
    with default_settings(
        session, {"reelmart.chosen": "default", "reelmart.open": "default"}
    ):
        assert session.conf.get("reelmart.chosen") == "own"
        assert session.conf.get("reelmart.open") == "default"
    assert session.conf.get("reelmart.chosen") == "own"
    assert session.conf.get("reelmart.open", None) is None


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
