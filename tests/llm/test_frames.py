"""Tests that staging limits Arrow batch size and restores the Spark config."""

import pyarrow as pa
from pyspark.sql.functions import col, lpad

from farflung.llm.frames import settings, stage_to_parquet

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_staging_limits_arrow_batch_size_and_restores_config(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    texts = spark.range(0, 2000, 1, 1).select(
        lpad(col("id").cast("string"), 10_000, "x")
    )
    batches = stage_to_parquet(
        texts.mapInArrow(measure_batches, "n_rows long, n_bytes long"), "batches"
    ).collect()
    assert sum(batch.n_rows for batch in batches) == 2000
    assert max(batch.n_bytes for batch in batches) < 4 << 20
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit


def test_overlapping_settings_contexts_restore_config(spark):
    first, second = (settings(spark, {MAX_BATCH_BYTES_KEY: 1234}) for _ in range(2))
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1234"
    second.__exit__(None, None, None)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
