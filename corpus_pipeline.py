"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
``farflung.llm.queries``. All stages but the last preserve the columns of ``docs``, regardless of
their names. No stage truncates long texts, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farflung.llm import queries
from farflung.llm.decontamination import drop_contaminated
from farflung.llm.frames import run_steps
from farflung.llm.line_dedup import drop_repeated_lines
from farflung.llm.near_dedup import drop_near_duplicates
from farflung.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose expected toxicity severity is too high.

    Null and empty texts count as non-toxic. Rows with the same id, including null, are kept or
    dropped together.
    """
    return drop_toxic(
        docs, queries.train_severity_model(docs, sf_dir), queries.MAX_SEVERITY
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, and drop documents left with no lines.

    A duplicated line is kept in the document with the smallest id (nulls first). Null and empty
    texts are unchanged. Rows with the same id and text count as one document and share its result.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster.

    Each cluster keeps a single row with its smallest id. Null and empty texts form one cluster.
    Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps with a benchmark item.

    Null and empty texts never match. Rows with the same id, including null, are kept or dropped
    together.
    """
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, queries.WINDOW_WORDS)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into training sequences.

    A null or empty text yields only the end token. Every row is packed, even if its id is null or
    duplicated. Chunks of equal length are packed in id order, and extra columns are dropped.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each to Parquet and keeping only the final table."""
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_steps(queries.read_table(spark, sf_dir, "documents"), steps)
