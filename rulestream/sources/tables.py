"""Reading the input tables with their declared schemas, and landing outputs.

Tables live in one folder as ``<folder>/<name>.parquet`` (a file or a folder of
parquet files). Reads never infer types: the declared schema is applied and the
files' own schema is checked against it first, so a file with a different layout
fails the job instead of silently turning into nulls.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, MapType, StructType

from rulestream.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """The files of a table do not carry the declared schema."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _same_type(a: DataType, b: DataType) -> bool:
    if isinstance(a, StructType) and isinstance(b, StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields)
        )
    if isinstance(a, MapType) and isinstance(b, MapType):
        return _same_type(a.keyType, b.keyType) and _same_type(a.valueType, b.valueType)
    return a.simpleString() == b.simpleString()


def check_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail when the footer of any parquet file at ``path`` differs from ``schema``.

    Every file is looked at by itself: in a merged schema, a column that one
    file lacks would go unnoticed and be read as nulls. Footers are read in
    tasks, several files at a time.
    """
    declared = {f.name: f.dataType for f in schema.fields}

    def problems(file: str) -> list[str]:
        found = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        return (
            [f"{file}: missing column {name}" for name in declared if name not in found]
            + [f"{file}: undeclared column {name}" for name in found if name not in declared]
            + [
                f"{file}: {name} is {found[name].simpleString()}, declared {kind.simpleString()}"
                for name, kind in declared.items()
                if name in found and not _same_type(found[name], kind)
            ]
        )

    files = spark.read.schema(schema).parquet(path).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        wrong = [problem for each in pool.map(problems, files) for problem in each]
    if wrong:
        raise SchemaMismatch("; ".join(wrong[:20]))


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    streaming: bool = False,
    check: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read input table ``name`` from ``folder`` with its declared schema.

    ``check=True`` first compares the files' footers with the declared
    schema (landing jobs and streams do); otherwise a column whose type
    cannot be read as declared still fails the scan.
    With ``streaming=True`` the same files become a file stream source in file
    order; ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    schema = TABLES[name]
    path = table_path(folder, name)
    if check:
        check_schema(spark, path, schema)
    if streaming:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if _is_file(spark, path):
            # A file stream watches a folder: watch the table's folder, this file only.
            return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
        return reader.parquet(path)
    return spark.read.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as parquet at ``path``, replacing what a previous attempt left."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def land(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table read back.

    Reading the output back cuts the lineage, so later steps and the caller's
    actions do not recompute the job.
    """
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )
