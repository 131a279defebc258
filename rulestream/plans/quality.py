"""Data-quality and arrival reports over the raw inputs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulestream.functions.timecols import day_of, window_end, window_start
from rulestream.operators.arrival import seen_before, with_arrival
from rulestream.session import new_run_dir
from rulestream.sources import messages as msg
from rulestream.sources.tables import land, read_table

METRIC_COLUMNS = ["sensor_id", "region_id", "ts", "data_type", "value"]
READING_COLUMNS = ["space_id", "region_id", "ts", "reading"]


def _copies(df: DataFrame, cols: list[str]) -> DataFrame:
    # Grouping treats NULL as equal to NULL and NaN as equal to NaN; partial
    # aggregation collapses a much-repeated row on each task.
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Metric rows delivered more than once, with their number of copies."""
    return _copies(read_table(spark, folder, "sensor_metrics"), METRIC_COLUMNS).where("copies >= 2")


def duplicate_space_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Reading rows delivered more than once, with their number of copies."""
    return _copies(read_table(spark, folder, "space_readings"), READING_COLUMNS).where("copies >= 2")


def metric_quality_by_sensor_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: rows, null / NaN / infinite values, missing
    regions and repeated rows. Distinct rows are counted first, so every
    measure is a sum over them."""
    rows = _copies(read_table(spark, folder, "sensor_metrics"), METRIC_COLUMNS)
    v = F.col("value")
    copies = F.col("copies")

    def where(cond):
        return F.sum(F.when(cond, copies).otherwise(0)).cast("long")

    return rows.groupBy("sensor_id", day_of("ts").alias("day")).agg(
        F.sum(copies).cast("long").alias("rows"),
        where(v.isNull()).alias("null_value"),
        where(F.isnan(v)).alias("nan_value"),
        where(F.abs(v) == float("inf")).alias("inf_value"),
        where(F.col("region_id").isNull()).alias("null_region"),
        F.sum(copies - 1).cast("long").alias("repeated_rows"),
    )


def sensors_in_several_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Sensors that report from more than one region on a UTC day.

    Filters are chosen by the region a metric names, so such a sensor's
    readings are judged by different filter sets. One row per sensor and day
    with the regions (code-point order, a missing region left out) and the
    number of metrics. Distinct (sensor, day, region) triples are formed first,
    so a busy sensor is collapsed by partial aggregation.
    """
    m = read_table(spark, folder, "sensor_metrics").where(F.col("region_id").isNotNull())
    per_region = m.groupBy("sensor_id", day_of("ts").alias("day"), "region_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_region.groupBy("sensor_id", "day")
        .agg(F.array_sort(F.collect_list("region_id")).alias("regions"), F.sum("rows").alias("metrics"))
        .where(F.size("regions") > 1)
    )


def approx_distinct_sensors_by_region_day(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """Rows and an estimate of distinct sensors per region and UTC day (HyperLogLog).

    Each sensor of a region and day enters the sketch once. A sketch grows with
    the sensors it has seen, so the many regions with few sensors take little
    memory. ``rsd`` is the estimate's relative standard deviation.
    """
    m = read_table(spark, folder, "sensor_metrics")
    per_sensor = m.groupBy("region_id", day_of("ts").alias("day"), "sensor_id").agg(F.count(F.lit(1)).alias("rows"))
    log_size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Sketches pass over empty text, so it is given a first letter.
    sketch = F.hll_sketch_agg(F.concat(F.lit("s"), "sensor_id"), log_size)
    return per_sensor.groupBy("region_id", "day").agg(F.sum("rows").alias("rows"), F.hll_sketch_estimate(sketch).alias("sensors"))


def approx_reading_quantiles_by_space_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of readings per building and UTC day."""
    r = read_table(spark, folder, "space_readings")
    r = r.where(F.col("ts").isNotNull() & F.col("reading").isNotNull() & ~F.isnan("reading"))
    q = F.percentile_approx("reading", [0.5, 0.9, 0.99], 10000)
    return r.groupBy("space_id", day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select("space_id", "day", "readings", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def parsed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bus messages parsed, with their rejection reason (NULL if accepted)."""
    raw = read_table(spark, folder, "metric_messages").dropDuplicates(msg.MESSAGE_KEY)
    return msg.parse_messages(raw)


def quarantine_metric_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Messages that cannot become metrics, once each, with the first reason."""
    return land(msg.rejected(parsed_messages(spark, folder)), out or new_run_dir(spark, "quarantine"))


def approx_publish_lag_by_partition_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per bus partition and publication hour: messages, approximate p50 / p99
    and exact maximum of (published_at - ts) in seconds."""
    ok = msg.accepted(parsed_messages(spark, folder))
    lag = (F.unix_micros("published_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx("lag", [0.5, 0.99], 10000)
    return (
        ok.withColumn("lag", lag)
        .groupBy("bus_partition", window_start("published_at", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max("lag").alias("max_lag"))
        .select("bus_partition", "hour", "messages", F.col("_q")[0].alias("p50_lag"), F.col("_q")[1].alias("p99_lag"), "max_lag")
    )


# Lateness bands, in seconds: upper bounds of each band.
LATENESS_BANDS = [
    ("on_time", 0),
    ("up_to_1s", 1),
    ("up_to_10s", 10),
    ("up_to_1m", 60),
    ("up_to_10m", 600),
    ("up_to_1h", 3600),
    ("up_to_6h", 21600),
    ("up_to_1d", 86400),
]


def late_sensor_metrics(
    spark: SparkSession, folder: str, chunk_rows: int = 1_000_000, slack_hours: int = 72
) -> DataFrame:
    """How late metrics arrive behind the event time already seen.

    lateness = (latest ts among earlier arrivals) - ts, in seconds, 0 when the
    row is not behind. One row per lateness band: rows in the band, the
    band's largest lateness, and ``covered``, the share of timed rows an
    allowance of the band's upper bound would keep. Rows without ts form the
    band ``no_time``.

    A broken clock must not make every later row look late. Times more than
    ``slack_hours`` outside the middle 98 % of all times form the band
    ``implausible`` and do not advance the event time seen.
    """
    metrics = read_table(spark, folder, "sensor_metrics").select("ts")
    middle = metrics.agg(F.percentile_approx(F.unix_micros("ts"), [0.01, 0.99], 10000)).first()[0] or [0, 0]
    slack = slack_hours * 3_600_000_000
    plausible = F.unix_micros("ts").between(middle[0] - slack, middle[1] + slack)
    m = with_arrival(metrics.withColumn("timed", F.col("ts").isNotNull()).withColumn("ts", F.when(plausible, F.col("ts"))))
    seen = seen_before(m, chunk_rows=chunk_rows)
    late = F.greatest(
        (F.unix_micros("seen_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0), F.lit(0.0)
    )
    band = F.when(~F.col("timed"), "no_time").when(F.col("ts").isNull(), "implausible")
    upper = F.when(F.col("ts").isNull(), F.lit(None).cast("double"))
    for name, bound in LATENESS_BANDS:
        band = band.when(F.coalesce(late, F.lit(0.0)) <= bound, name)
        upper = upper.when(F.coalesce(late, F.lit(0.0)) <= bound, float(bound))
    band = band.otherwise("over_1d")
    per = seen.select(band.alias("band"), upper.alias("upper_s"), F.coalesce(late, F.lit(0.0)).alias("lateness_s"), "ts")
    agg = per.groupBy("band", "upper_s").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.when(F.col("ts").isNotNull(), F.col("lateness_s"))).alias("max_lateness_s")
    )
    judged = ~F.col("band").isin("no_time", "implausible")
    timed = F.when(judged, F.col("rows")).otherwise(0)
    order = Window.orderBy(~judged, F.coalesce("upper_s", F.lit(float("inf"))))
    total = Window.partitionBy()
    return agg.select(
        "band",
        "upper_s",
        "rows",
        "max_lateness_s",
        (F.sum(timed).over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.sum(timed).over(total)).alias("covered"),
    )


def late_readings_dropped(
    spark: SparkSession, folder: str, size: str = "1 minute", files_per_batch: int = 1
) -> DataFrame:
    """Readings the live alerting job drops when it reads ``files_per_batch``
    files per micro-batch, oldest file first.

    A reading is dropped when its window ended at or before the latest ts of
    earlier micro-batches; readings of the first batch never are. Each row gives
    the reading, its file, its window and how late it was.
    """
    readings = read_table(spark, folder, "space_readings").select(
        *READING_COLUMNS, F.col("_metadata.file_path").alias("arrival_file"), F.col("_metadata.file_modification_time").alias("_at")
    )
    files = readings.groupBy("arrival_file", "_at").agg(F.max("ts").alias("_max"))
    # One row per file: small enough to order as a whole.
    number = F.row_number().over(Window.orderBy("_at", "arrival_file")) - 1
    batches = files.withColumn("_batch", F.floor(number / F.lit(files_per_batch)))
    earlier = Window.orderBy("_batch").rangeBetween(Window.unboundedPreceding, -1)
    seen = batches.select("arrival_file", F.max("_max").over(earlier).alias("seen_ts")).where("seen_ts IS NOT NULL")
    start = window_start("ts", size)
    timed = readings.where(F.col("ts").isNotNull()).withColumn("window_start", start)
    return (
        timed.withColumn("window_end", window_end("window_start", size))
        .join(seen, "arrival_file")
        .where(F.col("window_end") <= F.col("seen_ts"))
        .select(
            *READING_COLUMNS,
            "arrival_file",
            "window_start",
            "window_end",
            "seen_ts",
            ((F.unix_micros("seen_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)).alias("lateness_s"),
        )
    )
