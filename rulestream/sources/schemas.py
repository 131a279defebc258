"""Declared schemas of the input tables.

Timestamps are UTC instants in microseconds (Spark ``timestamp``).
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENSOR_METRICS = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("region_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("data_type", StringType()),
        StructField("value", DoubleType()),
    ]
)

FILTER_DESCRIPTION = StructType(
    [
        StructField("filter_type", StringType()),
        StructField("operator", StringType()),
        StructField("value", StringType()),
    ]
)

FILTER_CHANGES = StructType(
    [
        StructField("seq", LongType()),
        StructField("filter_id", StringType()),
        StructField("is_active", BooleanType()),
        StructField("ts", TimestampType()),
        StructField("region_id", StringType()),
        StructField("description", FILTER_DESCRIPTION),
    ]
)

SPACE_READINGS = StructType(
    [
        StructField("space_id", StringType()),
        StructField("region_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("reading", DoubleType()),
    ]
)

RULE_DESCRIPTION = StructType(
    [
        StructField("applied_on", MapType(StringType(), StringType())),
        StructField("threshold", DoubleType()),
        StructField("operator", StringType()),
    ]
)

RULE_CHANGES = StructType(
    [
        StructField("seq", LongType()),
        StructField("rule_id", StringType()),
        StructField("is_active", BooleanType()),
        StructField("ts", TimestampType()),
        StructField("description", RULE_DESCRIPTION),
    ]
)

METRIC_MESSAGES = StructType(
    [
        StructField("bus_offset", LongType()),
        StructField("bus_partition", IntegerType()),
        StructField("msg_key", StringType()),
        StructField("payload", StringType()),
        StructField("published_at", TimestampType()),
    ]
)

READING_ARRIVALS = StructType(
    [
        StructField("arrival_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("rule_seq", LongType()),
        *SPACE_READINGS.fields,
    ]
)

METRIC_ARRIVALS = StructType(
    [
        StructField("arrival_no", LongType()),
        StructField("received_at", TimestampType()),
        StructField("filter_seq", LongType()),
        *SENSOR_METRICS.fields,
    ]
)

TABLES = {
    "sensor_metrics": SENSOR_METRICS,
    "filter_changes": FILTER_CHANGES,
    "space_readings": SPACE_READINGS,
    "rule_changes": RULE_CHANGES,
    "metric_messages": METRIC_MESSAGES,
    "reading_arrivals": READING_ARRIVALS,
    "metric_arrivals": METRIC_ARRIVALS,
}
