"""Writing results: passing metrics or alerts, from batch or streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_results(
    df: DataFrame,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    checkpoint: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery | None:
    """Write a result DataFrame.

    Batch: ``fmt="parquet"`` replaces ``path``; ``fmt="console"`` prints rows.
    Streaming: starts and returns the query; a parquet sink needs ``path`` and
    ``checkpoint`` (the console sink only the latter, optionally).
    """
    if not df.isStreaming:
        if fmt == "console":
            df.show(truncate=False)
            return None
        df.write.mode("overwrite").format(fmt).save(path)
        return None
    writer = df.writeStream.outputMode(output_mode).format(fmt)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if path and fmt != "console":
        writer = writer.option("path", path)
    return writer.start()
