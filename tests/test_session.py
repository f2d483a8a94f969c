from contextlib import ExitStack

import pytest

from tillstream.session import (
    SHUFFLE_PARTITIONS_KEY,
    overridden,
    get_shuffle_partitions,
)


def test_overlapping_config_overrides_can_exit_in_any_order(spark):
    original_partitions = get_shuffle_partitions(spark)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(overridden(spark, SHUFFLE_PARTITIONS_KEY, 21))
        with overridden(spark, SHUFFLE_PARTITIONS_KEY, 22):
            outer_stack.close()
            assert get_shuffle_partitions(spark) == 22
    assert get_shuffle_partitions(spark) == original_partitions


def test_override_restores_unset_config_after_exception(spark):
    with pytest.raises(InterruptedError), overridden(
        spark, "spark.tillstream.unused", "on"
    ):
        raise InterruptedError
    assert spark.conf.get("spark.tillstream.unused", None) is None
