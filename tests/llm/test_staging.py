import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.llm.staging import BATCH_BYTES, BATCH_BYTES_SETTING, stage_and_release


def test_staging_limits_arrow_batch_size_and_restores_session_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [len(batch)], "size": [batch.nbytes]})

    original_setting = spark.conf.get(BATCH_BYTES_SETTING, None)
    docs = spark.range(100, 400, 1, 1).select(
        F.repeat(F.col("id").cast("string"), 20_000)
    )
    batch_stats = stage_and_release(
        docs.toDF("text").mapInArrow(measure_batches, "texts long, size long")
    ).collect()
    assert sum(row["texts"] for row in batch_stats) == 300
    assert max(row["size"] for row in batch_stats) < 1.1 * BATCH_BYTES
    assert spark.conf.get(BATCH_BYTES_SETTING, None) == original_setting
