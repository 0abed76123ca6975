"""CSV extracts of shipments: export with nested columns as JSON text, and typed ingest of
raw extract lines.

The export writes a header, doubles quotes inside values and quotes values holding commas or
line breaks; nulls are empty fields. Timestamps are ISO 8601 UTC text with microseconds and
``+00:00``; the temperature log becomes a JSON array of ``{"timestamp", "temp_c"}`` objects
(null kept as null, NaN as NaN) and the range a JSON array of numbers. Reading the file back
with :func:`type_shipment_lines` returns the rows exactly, to the microsecond.

Ingest never drops or fails a line: a value that does not parse becomes null and is left to
the gate to judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialguard.functions.time import iso_utc_text, parse_iso_instant
from trialguard.schemas import SHIPMENT_FIELDS

LABEL_PREFIX = "_ground_truth_"
#: Values can hold line breaks, so one task reads a whole file. Files of few rows keep that task small.
ROWS_PER_FILE = 2_000
TIME_COLUMNS = ("ship_timestamp", "expected_arrival", "actual_arrival")
_RAW_LOG = T.ArrayType(
    T.StructType(
        [T.StructField("timestamp", T.StringType()), T.StructField("temp_c", T.DoubleType())]
    )
)
_RANGE = T.ArrayType(T.DoubleType())
_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"}


def _number_text(x: Column) -> Column:
    """JSON text of a double: null, NaN, Infinity or the shortest exact decimal."""
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .otherwise(x.cast("string"))
    )


def log_json(log: Column) -> Column:
    """The temperature log as JSON text: ``[{"timestamp": ..., "temp_c": ...}, ...]``."""
    items = F.transform(
        log,
        lambda r: F.when(r.isNull(), F.lit("null")).otherwise(
            F.concat(
                F.lit('{"timestamp": '),
                F.when(r["timestamp"].isNull(), F.lit("null")).otherwise(
                    F.concat(F.lit('"'), iso_utc_text(r["timestamp"]), F.lit('"'))
                ),
                F.lit(', "temp_c": '),
                _number_text(r["temp_c"]),
                F.lit("}"),
            )
        ),
    )
    return F.when(log.isNotNull(), F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")))


def range_json(temp_range: Column) -> Column:
    """The range as JSON text, such as ``[2.0, 8.0]``."""
    items = F.transform(temp_range, _number_text)
    return F.when(
        temp_range.isNotNull(), F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
    )


def to_extract_text(shipments: DataFrame) -> DataFrame:
    """Every column as text; label columns are left out."""
    out = []
    for name, dtype in ((f.name, f.dataType) for f in shipments.schema.fields):
        if name.startswith(LABEL_PREFIX):
            continue
        c = F.col(name)
        if isinstance(dtype, T.TimestampType):
            out.append(iso_utc_text(c).alias(name))
        elif name == "temperature_log":
            out.append(log_json(c).alias(name))
        elif name == "required_temp_range":
            out.append(range_json(c).alias(name))
        else:
            out.append(c.cast("string").alias(name))
    return shipments.select(*out)


def write_extract(shipments: DataFrame, path: str) -> None:
    """Write a CSV extract with a header and doubled quotes, in files of ROWS_PER_FILE rows at most."""
    (
        to_extract_text(shipments)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_extract_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an extract back as text with a declared all-string schema (no inference)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _text(c: Column) -> Column:
    return F.when(c != "", c)


def _one_array(text: Column, kind: T.ArrayType) -> Column:
    """JSON text that is one array of this kind from its first character to its last, else null.

    The parser stops after the first complete value and ignores what follows. So the text is read as
    the only element of a list that has another key behind it: text that is cut off, goes on after its
    end or closes too many brackets spoils the list or the key.
    """
    within = T.StructType([T.StructField("list", T.ArrayType(kind)), T.StructField("end", T.IntegerType())])
    read = F.from_json(F.concat(F.lit('{"list":['), text, F.lit('],"end":1}')), within, _JSON_OPTIONS)
    return F.when((read["end"] == 1) & (F.size(read["list"]) == 1), read["list"][0])


def parse_log(text: Column) -> Column:
    """JSON log text to ``array<struct<timestamp, temp_c>>``; anything that is not a JSON
    array of objects gives null."""
    return F.transform(
        _one_array(_text(text), _RAW_LOG),
        lambda r: F.when(
            r.isNotNull(),
            F.struct(
                parse_iso_instant(r["timestamp"]).alias("timestamp"),
                r["temp_c"].alias("temp_c"),
            ),
        ),
    )


def parse_range(text: Column) -> Column:
    """JSON range text to ``array<double>``; anything that is not a JSON array of numbers, an array
    with a null included, gives null."""
    found = _one_array(_text(text), _RANGE)
    return F.when(~F.exists(found, lambda x: x.isNull()), found)


def type_shipment_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Typed shipment rows from text columns, one per line; extra columns are copied."""
    out = []
    for f in SHIPMENT_FIELDS:
        c = F.col(f.name)
        if f.name in TIME_COLUMNS:
            out.append(parse_iso_instant(_text(c)).alias(f.name))
        elif f.name == "temperature_log":
            out.append(parse_log(c).alias(f.name))
        elif f.name == "required_temp_range":
            out.append(parse_range(c).alias(f.name))
        else:
            out.append(_text(c).alias(f.name))
    return lines.select(*out, *[F.col(k) for k in keep if k in lines.columns])


def landing_batch(source_file: Column) -> Column:
    """The YYYYMMDD landing folder of an extract path ``.../YYYYMMDD/<file>``."""
    return F.regexp_extract(source_file, r"(\d{8})/[^/]*$", 1)
