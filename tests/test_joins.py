"""Tests for broadcast join thresholds in multi-step jobs."""

import pytest

from spillwatt.operators.joins import (
    STEP_BROADCAST_BYTES,
    fits_broadcast,
    small_broadcasts,
)

BROADCAST_THRESHOLD_KEYS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


@pytest.mark.parametrize(
    ("own", "measured"), [(None, STEP_BROADCAST_BYTES), ("1k", 1024), ("-1", -1)]
)
def test_thresholds_are_only_lowered_and_are_restored_after_failure(
    spark, own, measured
):
    session = spark.newSession()
    if own:
        session.conf.set(BROADCAST_THRESHOLD_KEYS[0], own)
    with pytest.raises(KeyError), small_broadcasts(session):
        assert [int(session.conf.get(key)) for key in BROADCAST_THRESHOLD_KEYS] == [
            -1,
            measured,
        ]
        raise KeyError
    assert [session.conf.get(key, None) for key in BROADCAST_THRESHOLD_KEYS] == [
        own,
        None,
    ]


def test_per_step_broadcast_threshold_is_lower(spark):
    df = spark.range(100_000)
    assert fits_broadcast(df) and not fits_broadcast(df, step=True)
