"""Dropping documents by what their text holds, without a join."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType


def keep_rows(docs: DataFrame, text_col: str, keep: Callable[[pa.Array], object]) -> DataFrame:
    """The rows of ``docs`` for whose texts ``keep`` gives true.

    Texts pass through the task that judges them, so nothing is shuffled. Other
    columns may have any names and come back unchanged.
    """
    names, place = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(place)), pa.bool_()))

    fields = [StructField(f"c{k}", f.dataType, f.nullable) for k, f in enumerate(docs.schema.fields)]
    return docs.toDF(*(f.name for f in fields)).mapInArrow(run, StructType(fields)).toDF(*names)
