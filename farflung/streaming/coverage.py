"""Running distance metrics over streams of points: center coverage and class diameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    nullif,
    size,
    struct,
    to_date,
    when,
)

from farflung.functions.vectors import distance
from farflung.operators.assignment import make_assigner
from farflung.plans.checkpoints import snapshot
from farflung.plans.joins import lookup_join, union_all
from farflung.streaming.job import StreamJob


class CenterCoverage(StreamJob):
    """Track the count and distance statistics of assigned points per ``made_at`` date and center.

    Late data is never dropped, and points with a null ``made_at`` are grouped under a null day.
    """

    def __init__(self, spark: SparkSession, folder: str, centers: DataFrame):
        super().__init__(spark, folder)
        self._assign = make_assigner(centers.select("id", "vec"))
        self.coverage = self._stored(
            "coverage",
            "day date, center_id long, n_points long, radius double, total_dist double",
            ["day", "center_id"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        partials_df = (
            self._assign(batch_df)
            .where(isnotnull("site_id"))
            .groupBy(to_date("made_at").alias("day"), col("site_id").alias("center_id"))
            .agg(
                count("*").alias("n_points"),
                F.max("dist").alias("radius"),
                F.sum("dist").alias("total_dist"),
            )
        )
        self.coverage.accumulate(
            snapshot(partials_df),
            batch_id,
            n_points=F.sum("n_points"),
            radius=F.max("radius"),
            total_dist=F.sum("total_dist"),
        )

    def result(self) -> DataFrame:
        avg_dist = col("total_dist") / col("n_points")
        return self.coverage.read().withColumn("avg_dist", avg_dist).drop("total_dist")


class ClassDiameters(StreamJob):
    """Approximate each label's diameter, storing only two points per label.

    The job tracks a label's first point (its *anchor*) and the point farthest from it. All points
    lie within that distance of the anchor, and so within twice that distance of each other. The
    estimate is therefore at least half the true diameter.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.spans = self._stored(
            "spans",
            "label string, n_points long, anchor_id long, anchor array<double>, "
            "far_id long, diameter double",
            ["label"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_anchors = snapshot(
            batch_df.groupBy("label").agg(
                F.min("id").alias("anchor_id"), min_by("vec", "id").alias("anchor")
            ),
            dim=F.max(size("anchor")),
        )
        existing_df = self.spans.read(batch_id, matching=batch_anchors)
        preferred_anchor = min_by(
            struct("anchor_id", "anchor"), isnull("n_points")
        ).alias("a")
        anchors_df = (
            union_all([existing_df, batch_anchors.df])
            .groupBy("label")
            .agg(preferred_anchor)
        )
        distances_df = lookup_join(
            batch_df, snapshot(anchors_df.select("label", "a.*")), ["label"]
        ).select(
            "label",
            lit(1).alias("n_points"),
            "anchor_id",
            when(col("id") == col("anchor_id"), col("anchor")).alias("anchor"),
            nullif("id", "anchor_id").alias("far_id"),
            distance("vec", "anchor", batch_anchors.metrics["dim"]).alias("diameter"),
        )
        sort_key = struct(-col("diameter"), isnull("far_id"), "far_id")
        spans_df = (
            existing_df.unionByName(distances_df)
            .groupBy("label", "anchor_id")
            .agg(
                F.sum("n_points").alias("n_points"),
                any_value("anchor", True).alias("anchor"),
                min_by("far_id", sort_key).alias("far_id"),
                F.max("diameter").alias("diameter"),
            )
        )
        self.spans.upsert(spans_df, batch_id)

    def result(self) -> DataFrame:
        has_pair = isnotnull("far_id")
        return self.spans.read().select(
            "label",
            "n_points",
            when(has_pair, least("anchor_id", "far_id")).alias("id_a"),
            when(has_pair, greatest("anchor_id", "far_id")).alias("id_b"),
            "diameter",
        )
