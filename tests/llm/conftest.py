from collections.abc import Iterator

import pytest

from tests.support import configured


@pytest.fixture
def in_small_pieces(spark) -> Iterator[None]:
    """Lower the size thresholds so that small corpora use the terabyte-scale query plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
        "spark.namesake.hotKeyRows": 20,
        "spark.namesake.broadcastRows": 20,
        "spark.namesake.bucketRecords": 3000,
        "spark.namesake.parcelFanOut": 4,
    }
    with configured(spark, overrides):
        yield


@pytest.fixture(params=["whole", "in_small_pieces"])
def either_plan(request) -> None:
    if request.param != "whole":
        request.getfixturevalue(request.param)
