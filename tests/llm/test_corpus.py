import pyarrow as pa

from namesake.llm.corpus import ensure_parallelism
from tests.support import configured

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_sizes(spark) -> list[int]:
    ids = ensure_parallelism(spark.range(200)).coalesce(1)
    texts = ids.selectExpr("rpad(string(id), 100000, 'x') AS text")
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    return [row.n for row in sizes.collect()]


def test_limits_arrow_batch_size_without_truncating_text(spark):
    spark.conf.unset(BATCH_BYTES)
    sizes = batch_sizes(spark)
    assert sum(sizes) >= 200 * 100_000 and max(sizes) < 5 << 20


def test_respects_session_arrow_batch_size(spark):
    with configured(spark, {BATCH_BYTES: "32m"}):
        assert len(batch_sizes(spark)) == 1
