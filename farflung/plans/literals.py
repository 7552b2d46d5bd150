"""DataFrames built on the driver: empty tables and small models such as ``k`` centers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def points_frame(spark: SparkSession, ids: np.ndarray, coords: np.ndarray) -> DataFrame:
    """Create a ``pos, id, vec`` DataFrame, where ``pos`` is the zero-based input index."""
    columns = {
        "pos": pa.array(range(len(ids)), pa.int64()),
        "id": pa.array(ids, pa.int64()),
        "vec": pa.array(coords.tolist(), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))
