"""Size limits for tasks and broadcasts.

These limits determine which plan is used and never change an exact result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

BLOCK_BYTES_KEY = "spark.farflung.blockBytes"
TILE_POINTS_KEY = "spark.farflung.tilePoints"
BROADCAST_BYTES_KEY = "spark.farflung.broadcastBytes"

_BYTES_PER_POINT = 48
_BYTES_PER_COORDINATE = 8


@dataclass(frozen=True)
class Limits:
    """Size limits that can be overridden in the session configuration.

    Attributes:
        block_bytes: bytes per block, the unit of work for linear-time operations.
        tile_points: points per tile, the unit of work for quadratic-time operations.
        broadcast_bytes: maximum size of a broadcast table.
    """

    block_bytes: int = 8 << 20
    tile_points: int = 2048
    broadcast_bytes: int = 64 << 20

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session configuration, falling back to the defaults."""
        return cls(
            int(spark.conf.get(BLOCK_BYTES_KEY, str(cls.block_bytes))),
            int(spark.conf.get(TILE_POINTS_KEY, str(cls.tile_points))),
            int(spark.conf.get(BROADCAST_BYTES_KEY, str(cls.broadcast_bytes))),
        )

    def block_points(self, dim: int) -> int:
        """Return the number of ``dim``-dimensional points that fit in a block."""
        return max(
            2, self.block_bytes // (_BYTES_PER_POINT + _BYTES_PER_COORDINATE * dim)
        )


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages whose cost is not reflected in their input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
