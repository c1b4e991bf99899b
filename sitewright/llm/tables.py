"""What the operators share: reading tables, shared-folder writes, Arrow batch helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sitewright.session import materialise

__all__ = ["map_rows", "materialise", "read_table", "text_bytes"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``root``, with every column it has."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of every value; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def map_rows(df: DataFrame, rows: Callable[[pa.RecordBatch], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``rows`` to each Arrow batch of ``df``; it returns the columns of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = rows(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[field.name], type=field.type) for field in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
