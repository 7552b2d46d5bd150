"""Parsers for the two text formats: ``<id> <class>`` records and comma-separated points.

Both take a DataFrame with a ``line`` column and add a ``status`` instead of dropping invalid lines.
Neither raises on any input, regardless of the session's ANSI mode.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnull, lit, rtrim, size, split, when

from farflung.functions.vectors import all_finite

OK = "ok"
BLANK = "blank"
BAD_ID = "bad_id"
NO_LABEL = "no_label"
MALFORMED = "malformed"
WRONG_DIM = "wrong_dim"

_INTEGER = r"\A[+-]?[0-9]+\z"
# A cast to double also accepts NaN, Infinity, hexadecimal and type suffixes. Rejecting their
# letters restricts it to decimal numbers.
_NON_NUMERIC_CHAR = r"[^0-9eE+\-., ]"


def parse_records(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``record_id`` and ``label``; the last two are null unless the line is valid.

    Trailing spaces are trimmed and the line is split on each space. The first token is a 64-bit
    id, the second is the label, which may be empty, and the rest is ignored.
    """
    tokens = col("_tokens")
    record_id = when(tokens[0].rlike(_INTEGER), tokens[0].try_cast("long"))
    status = (
        when(rtrim("line") == "", BLANK)
        .when(isnull("record_id"), BAD_ID)
        .when(size(tokens) < 2, NO_LABEL)
        .otherwise(OK)
    )
    is_valid = col("status") == OK
    return (
        lines.withColumn("_tokens", split(rtrim("line"), " ", 3))
        .withColumn("record_id", record_id)
        .withColumn("status", status)
        .withColumn("record_id", when(is_valid, col("record_id")))
        .withColumn("label", when(is_valid, get(tokens, 1)))
        .drop("_tokens")
    )


def parse_points(lines: DataFrame, dim: int | None = None) -> DataFrame:
    """Add ``status`` and ``vec``, which is null unless the line is valid.

    Trailing commas are trimmed. Each token must be a finite decimal number, ignoring surrounding
    spaces. If ``dim`` is not set, any number of coordinates is accepted.
    """
    tokens = split(rtrim("line", lit(",")), ",")
    coords = when(
        ~col("line").rlike(_NON_NUMERIC_CHAR), tokens.try_cast("array<double>")
    )
    error_status = when(~all_finite("vec"), MALFORMED)
    if dim is not None:
        error_status = error_status.when(size("vec") != dim, WRONG_DIM)
    return (
        lines.withColumn("vec", coords)
        .withColumn("status", error_status.otherwise(OK))
        .withColumn("vec", when(col("status") == OK, col("vec")))
    )
