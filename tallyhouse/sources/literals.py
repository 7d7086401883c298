"""Create DataFrames from small driver-side collections, such as audit records."""

from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Sequence[dict[str, Any]] = ()
) -> DataFrame:
    """Create a local relation, so that Spark knows its size and can eliminate joins with it when it is empty."""
    if not rows:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
