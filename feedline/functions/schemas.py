"""Record schemas: derived from samples, or declared where the feed fixes them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import samples

# Columns of a record read from a topic, as Spark's topic source exposes them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# The fifteen daily report fields, in file order; all text.
DAILY_REPORT_FIELDS = [
    "ID", "Updated", "Confirmed", "ConfirmedChange", "Deaths", "DeathsChange",
    "Recovered", "RecoveredChange", "Latitude", "Longitude", "ISO2", "ISO3",
    "Country_Region", "AdminRegion1", "AdminRegion2",
]
DAILY_REPORT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in DAILY_REPORT_FIELDS])

# Time-series records as landed in files.
TIME_SERIES_SCHEMA = T.StructType([
    T.StructField("Latitude", T.DoubleType()),
    T.StructField("Longitude", T.DoubleType()),
    T.StructField("Country", T.StringType()),
    T.StructField("Province", T.StringType()),
    T.StructField("Date", T.LongType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Count", T.LongType()),
    T.StructField("Difference", T.DoubleType()),
    T.StructField("Source", T.StringType()),
    T.StructField("Country Latest", T.LongType()),
])

# Headerless CSV drops: an id and a text.
ID_TEXT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Social-media posts, as far as the extraction job reads them.
POST_SCHEMA = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(T.StructType([
            T.StructField("text", T.StringType()),
        ]))),
    ])),
])

# Travel notices: a location and a free-form notice, text or an object.
TRAVEL_NOTICE_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("data", T.StringType()),
])

# Arrival notices from the object store.
OBJECT_EVENT_SCHEMA = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([
                T.StructField("key", T.StringType()),
                T.StructField("size", T.LongType()),
            ])),
        ])),
    ]))),
])

# Sites of the keyed site table.
SITE_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (``StructType.add`` changes
    the schema in place)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, data_type)])


_INFERRED: dict[str, str] = {}


def schema_from_sample(spark: SparkSession, sample: str) -> T.StructType:
    """Infer a record schema from one sample JSON document.

    Inference runs as a one-row Spark job with ``schema_of_json``; the result
    depends only on the sample, so it is remembered per sample.  A sample that
    is an array gives the schema of its elements.
    """
    if sample not in _INFERRED:
        _INFERRED[sample] = spark.range(1).select(F.schema_of_json(F.lit(sample))).first()[0]
    ddl = _INFERRED[sample]
    inferred = T.DataType.fromDDL(ddl)
    if isinstance(inferred, T.ArrayType):
        inferred = inferred.elementType
    if not isinstance(inferred, T.StructType):
        raise ValueError(f"sample is not a JSON object or array of objects: {ddl}")
    return inferred


def case_schema(spark: SparkSession) -> T.StructType:
    return schema_from_sample(spark, samples.CASE_SAMPLE)


def geo_schema(spark: SparkSession) -> T.StructType:
    return schema_from_sample(spark, samples.GEO_SAMPLE)


def daily_report_message_schema(spark: SparkSession) -> T.StructType:
    return schema_from_sample(spark, samples.DAILY_REPORT_SAMPLE)


def reverse_geo_schema(spark: SparkSession) -> T.StructType:
    return schema_from_sample(spark, samples.REVERSE_GEO_SAMPLE)


# Case fields landed by the case jobs, in output order.
CASE_FIELDS = [
    "location", "country_code", "latitude", "longitude", "confirmed", "dead",
    "recovered", "velocity_confirmed", "velocity_dead", "velocity_recovered",
    "updated_date", "eventTimeLong",
]

# Geo fields landed by the geo job, with the coordinate renames.
GEO_FIELDS = ["city", "countryCode", "postalCode", "countryName", "lat", "long"]
GEO_RENAMES = {"lat": "latitude", "long": "longitude"}
