"""Declared schemas of the landed tables; every column is nullable because rejecting nulls
is the gate's job, not the reader's."""

from __future__ import annotations

from pyspark.sql import types as T

READING = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("temp_c", T.DoubleType(), True),
    ]
)
TEMPERATURE_LOG = T.ArrayType(READING, True)
TEMP_RANGE = T.ArrayType(T.DoubleType(), True)

SHIPMENT_FIELDS = [
    T.StructField("shipment_id", T.StringType(), True),
    T.StructField("trial_id", T.StringType(), True),
    T.StructField("origin_site", T.StringType(), True),
    T.StructField("destination_site", T.StringType(), True),
    T.StructField("carrier", T.StringType(), True),
    T.StructField("ship_timestamp", T.TimestampType(), True),
    T.StructField("expected_arrival", T.TimestampType(), True),
    T.StructField("actual_arrival", T.TimestampType(), True),
    T.StructField("temperature_log", TEMPERATURE_LOG, True),
    T.StructField("required_temp_range", TEMP_RANGE, True),
]
LANDING = [
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), True),
]

SHIPMENTS = T.StructType(SHIPMENT_FIELDS + LANDING)

SITES = T.StructType(
    [
        T.StructField("site_id", T.StringType(), True),
        T.StructField("trial_id", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("enrollment_target", T.IntegerType(), True),
        T.StructField("enrollment_actual", T.IntegerType(), True),
        T.StructField("enrollment_deadline", T.DateType(), True),
        T.StructField("enrollment_start_date", T.DateType(), True),
    ]
    + LANDING
)

DOSING_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("patient_id", T.StringType(), True),
        T.StructField("trial_id", T.StringType(), True),
        T.StructField("scheduled_date", T.DateType(), True),
        T.StructField("actual_date", T.DateType(), True),
        T.StructField("protocol_deviation_flag", T.BooleanType(), True),
    ]
    + LANDING
)

LANDING_SHIPMENTS = T.StructType(
    [T.StructField(f.name, T.StringType(), True) for f in SHIPMENT_FIELDS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
    ]
)

GROUND_TRUTH = T.StructType(
    [
        T.StructField("record_id", T.StringType(), True),
        T.StructField("entity", T.StringType(), True),
        T.StructField("anomaly", T.BooleanType(), True),
        T.StructField("data_defect", T.BooleanType(), True),
    ]
)

ASSESSED_SHIPMENTS = T.StructType(
    [f for f in SHIPMENT_FIELDS if f.name not in ("trial_id", "actual_arrival", "temperature_log")]
    + [T.StructField("breached", T.BooleanType(), True)]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shipments": SHIPMENTS,
    "sites": SITES,
    "dosing_events": DOSING_EVENTS,
    "landing_shipments": LANDING_SHIPMENTS,
    "ground_truth": GROUND_TRUTH,
    "site_snapshots": SITES,
    "assessed_shipments": ASSESSED_SHIPMENTS,
}
