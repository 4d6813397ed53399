"""Arrival notices from the object store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions.json import STRICT, is_json_object

# Only the fields the decoder reads; text fields accept any JSON value.
_NOTICE_SCHEMA = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([T.StructField("key", T.StringType())])),
        ])),
    ]))),
])


def decode_object_events(df: DataFrame, body: str = "body", keep: list[str] | None = None,
                         scheme: str = "s3a") -> DataFrame:
    """One row per record of each notice: bucket, URL-decoded key and full URI.

    Keys arrive URL-encoded (``+`` is a space, ``%XX`` a UTF-8 byte).  Bodies that
    are not JSON or carry no ``Records`` array give no rows; every record of a
    notice gives a row, numbered from 0 in ``record_index``.
    """
    keep = list(keep or [])
    parsed = df.select(*keep, F.from_json(F.when(is_json_object(body), F.col(body)), _NOTICE_SCHEMA, STRICT).alias("_n"))
    records = parsed.select(*keep, F.posexplode(F.col("_n.Records")).alias("record_index", "_r"))
    bucket = F.col("_r.s3.bucket.name")
    key = F.try_url_decode(F.col("_r.s3.object.key"))
    return records.select(
        *keep,
        F.col("record_index").cast("int").alias("record_index"),
        bucket.alias("bucket"),
        key.alias("object_key"),
        F.concat(F.lit(f"{scheme}://"), bucket, F.lit("/"), key).alias("uri"),
    )
