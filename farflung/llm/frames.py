"""DataFrame helpers shared by the operators: staging, sampling and column pass-through."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from farflung.arguments import require_positive
from farflung.functions.ids import uniform_hash
from farflung.plans.checkpoints import run_folder, short_lived_checkpoints, snapshot
from farflung.plans.joins import lookup_join
from farflung.plans.session import SMALL_ARROW_BATCH_CONF, settings
from farflung.sources.files import ManagedFolders

ZSTD_PARQUET_OPTIONS = {"compression": "zstd"}
# For megabyte-sized rows, which a reader would otherwise load a hundred at a time.
WIDE_PARQUET_OPTIONS = ZSTD_PARQUET_OPTIONS | {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# For hashes, which don't compress. A split's size in bytes then also bounds its number of values.
PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 << 20),
}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}
_SINGLE_LEVEL_AGG_CONF = {"spark.sql.codegen.aggregate.map.twolevel.enabled": False}

# Tracks the folders of tables staged inside `run_steps`, so they can be cleaned up.
_pipeline_folders: ContextVar[ManagedFolders | None] = ContextVar("chain", default=None)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, replacing null with "" and malformed bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and the sanitized ``text``."""
    return docs.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def with_row_struct(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select ``cols``, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return df.select(struct("*").alias("row"), *cols)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so Spark does not recompute it wherever it is referenced."""
    return explode_outer(array(expr))


def exclude_docs(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, keeping all columns of ``docs``."""
    with settings(docs.sparkSession, SMALL_ARROW_BATCH_CONF):
        rejected_ids = snapshot(rejected.select("doc_id"))
    return lookup_join(
        with_row_struct(docs, "doc_id"), rejected_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def stage_to_parquet(
    df: DataFrame, name: str, options: Mapping[str, str] = ZSTD_PARQUET_OPTIONS
) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder.

    Unlike a checkpoint, the table is compressed and later steps read only the columns they need.
    """
    folder = run_folder(df.sparkSession, name)
    if managed_folders := _pipeline_folders.get():
        managed_folders.create(folder)
    return _write_and_read(df, folder, options)


def run_steps(df: DataFrame, steps: Iterable[tuple[str, Callable]]) -> DataFrame:
    """Run named steps in order, writing each result to Parquet for the next step to read.

    Once a result is written, the previous result is deleted, along with everything the step staged
    or checkpointed.
    """
    spark = df.sparkSession
    token = _pipeline_folders.set(managed_folders := ManagedFolders(spark))
    try:
        for name, step in steps:
            managed_folders.create(folder := run_folder(spark, name))
            with short_lived_checkpoints(spark):
                df = _write_and_read(step(df), folder, ZSTD_PARQUET_OPTIONS)
            managed_folders.keep_only([folder])
    finally:
        _pipeline_folders.reset(token)
    return df


@contextmanager
def scratch_table(
    df: DataFrame, name: str, options: Mapping[str, str] = ZSTD_PARQUET_OPTIONS
) -> Iterator[DataFrame]:
    """Stage ``df`` like :func:`stage_to_parquet`, but delete the table when the context exits."""
    managed_folders = ManagedFolders(df.sparkSession)
    folder = run_folder(df.sparkSession, name)
    managed_folders.create(folder)
    try:
        yield _write_and_read(df, folder, options)
    finally:
        managed_folders.keep_only([])


def _write_and_read(
    df: DataFrame, folder: str, options: Mapping[str, str]
) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    Its shuffle files are deleted immediately rather than at the next garbage collection.
    """
    spark, path = df.sparkSession, f"{folder}/rows"
    with settings(spark, _SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, n: int, key: str) -> DataFrame:
    """Sample the ``n`` rows with the lowest hash of ``key``, or all rows if there are fewer."""
    require_positive(n=n)
    # Pre-filter so the final task does not have to merge a full top-n list from every partition.
    fraction = (2 * n + 100) / max(1, df.count())
    return (
        df.where(uniform_hash(key) < fraction).orderBy(uniform_hash(key), key).limit(n)
    )


def labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``key, label, text`` for at most ``max_examples`` labelled documents.

    Null labels are ignored. An id or text with several labels takes the highest, so a large group
    of duplicates yields a single example. ``key`` is a hash of the text.
    """
    doc_labels = (
        labels.select("doc_id", col("label").cast("long").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = snapshot(bounded_sample(doc_labels, max_examples, "doc_id"))
    return (
        lookup_join(select_doc_texts(docs), sampled_labels, ["doc_id"])
        .groupBy(xxhash64("text").alias("key"))
        .agg(F.max("label").alias("label"), F.min("text").alias("text"))
    )


def disable_two_level_agg(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily skip the small first-level aggregate hash map, which high-cardinality keys miss."""
    return settings(spark, _SINGLE_LEVEL_AGG_CONF)
