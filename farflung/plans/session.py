"""Temporary session configuration overrides for the library's own jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Arrow batches sent to Python have several off-heap copies, and allocators retain that memory for
# later stages. By default, batches of text or point blocks can reach tens of megabytes.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 3 << 20}

# Maps (session, config key) to (reference count, original value) for each active override.
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_conf_lock = threading.Lock()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, int | bool]) -> Iterator[None]:
    """Override session configuration for the duration of the context.

    Contexts may overlap across threads. The last one to exit restores the original value.
    """
    with _conf_lock:
        for key, value in values.items():
            ref_count, original = _conf_overrides.get((spark, key)) or (
                0,
                spark.conf.get(key, None),
            )
            _conf_overrides[spark, key] = ref_count + 1, original
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_lock:
            for key in values:
                ref_count, original = _conf_overrides.pop((spark, key))
                if ref_count > 1:
                    _conf_overrides[spark, key] = ref_count - 1, original
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)
