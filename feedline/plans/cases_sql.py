"""DuckDB SQL stating what the case-feed queries return.

Each constant reads the recorded tables as views named after them and is
compared with the Spark job's result in the tests.  The decoding rules are
restated independently of the Spark code: a payload is one JSON object whose
listed fields have acceptable JSON types, or every field is null.
"""

_BIGINT_OK = ("(coalesce(json_type(j, '$.{f}'), 'NULL') IN ('NULL', 'BIGINT') OR "
              "(json_type(j, '$.{f}') = 'UBIGINT' AND "
              "TRY_CAST(json_extract_string(j, '$.{f}') AS HUGEINT) <= 9223372036854775807))")
_DOUBLE_OK = "(coalesce(json_type(j, '$.{f}'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))"

CASE_TEXT_FIELDS = ["location", "country_code", "updated_date"]
CASE_DOUBLE_FIELDS = ["latitude", "longitude"]
CASE_BIGINT_FIELDS = ["confirmed", "dead", "recovered", "velocity_confirmed", "velocity_dead",
                      "velocity_recovered", "eventTimeLong"]
CASE_FIELDS = ["location", "country_code", "latitude", "longitude", "confirmed", "dead",
               "recovered", "velocity_confirmed", "velocity_dead", "velocity_recovered",
               "updated_date", "eventTimeLong"]


def _field_value(f: str) -> str:
    if f in CASE_TEXT_FIELDS:
        return f"json_extract_string(j, '$.{f}')"
    if f in CASE_DOUBLE_FIELDS:
        return f"TRY_CAST(json_extract(j, '$.{f}') AS DOUBLE)"
    return f"TRY_CAST(json_extract_string(j, '$.{f}') AS BIGINT)"


def _field_ok(f: str) -> str:
    if f in CASE_TEXT_FIELDS:
        return "TRUE"
    if f in CASE_DOUBLE_FIELDS:
        return _DOUBLE_OK.format(f=f)
    return _BIGINT_OK.format(f=f)


# The payload text when it is one JSON object, else null: JSON functions only
# ever see valid objects.
_OBJECT_TEXT = ("(SELECT *, CASE WHEN json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT' "
                "THEN t END AS j FROM (SELECT *, decode(value) AS t FROM {table}))")
_IS_OBJECT = "(j IS NOT NULL)"
_ALL_OK = " AND ".join(_field_ok(f) for f in CASE_FIELDS)

# Every case message with its twelve fields, all null unless the whole record decodes.
DECODED_CASES_SQL = f"""
SELECT key, value, topic, "partition", "offset", "timestamp", t, is_object, ok,
       {", ".join(f'CASE WHEN ok THEN {_field_value(f)} END AS "{f}"' for f in CASE_FIELDS)}
FROM (SELECT *, {_IS_OBJECT} AS is_object,
             {_IS_OBJECT} AND {_ALL_OK} AS ok
      FROM {_OBJECT_TEXT.format(table="case_messages")})
"""

_COLS = ", ".join(f'"{f}"' for f in CASE_FIELDS)

LAND_CASE_MESSAGES_SQL = f"SELECT {_COLS} FROM ({DECODED_CASES_SQL})"

PARSE_CASE_PAYLOADS_PARTIAL_SQL = f"""
SELECT {", ".join(f'CASE WHEN is_object AND {_field_ok(f)} THEN {_field_value(f)} END AS "{f}"' for f in CASE_FIELDS)}
FROM (SELECT *, {_IS_OBJECT} AS is_object FROM {_OBJECT_TEXT.format(table="case_messages")})
"""

QUARANTINE_CASE_PAYLOADS_SQL = f"""
SELECT "partition", "offset", t AS payload,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN octet_length(value) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            ELSE 'wrong_type' END AS reason
FROM ({DECODED_CASES_SQL})
WHERE NOT coalesce(ok, FALSE)
"""

LAND_CASES_BY_DAY_SQL = f"""
SELECT {_COLS},
       CAST(DATE '1970-01-01' + CAST(floor("eventTimeLong" / 86400000) AS INTEGER) AS DATE) AS event_day
FROM ({DECODED_CASES_SQL})
"""

_LOOKUP = "(SELECT country_code AS lookup_code, country_name FROM country_lookup WHERE country_code IS NOT NULL)"

ENRICH_CASES_TO_TOPIC_SQL = f"""
SELECT c.location, c.country_code, l.country_name, c.latitude, c.longitude, c.confirmed, c.dead
FROM ({DECODED_CASES_SQL}) c LEFT JOIN {_LOOKUP} l ON c.country_code = l.lookup_code
"""

ENRICH_WITH_REFRESHING_LOOKUP_SQL = ENRICH_CASES_TO_TOPIC_SQL

UPSERT_ENRICHED_CASES_SQL = f"""
SELECT country_code, location, country_name, latitude, longitude, confirmed, dead, "eventTimeLong"
FROM (
  SELECT c.*, l.country_name,
         row_number() OVER (PARTITION BY c.country_code, c.location
                            ORDER BY c."eventTimeLong" DESC NULLS LAST, c."timestamp" DESC,
                                     c."partition" DESC, c."offset" DESC,
                                     l.country_name DESC NULLS LAST) AS rn
  FROM ({DECODED_CASES_SQL}) c LEFT JOIN {_LOOKUP} l ON c.country_code = l.lookup_code
  WHERE c.country_code IS NOT NULL AND c.location IS NOT NULL)
WHERE rn = 1
"""

LATEST_CASE_PER_PLACE_SQL = f"""
SELECT country_code, location, latitude, longitude, confirmed, dead, recovered, "eventTimeLong"
FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, location
                               ORDER BY "eventTimeLong" DESC, "timestamp" DESC,
                                        "partition" DESC, "offset" DESC) AS rn
  FROM ({DECODED_CASES_SQL})
  WHERE country_code IS NOT NULL AND location IS NOT NULL AND "eventTimeLong" IS NOT NULL)
WHERE rn = 1
"""

COUNTRY_CASE_SNAPSHOT_SQL = f"""
SELECT p.country_code, l.country_name, count(*) AS n_places,
       sum(p.confirmed) AS confirmed, sum(p.dead) AS dead
FROM ({LATEST_CASE_PER_PLACE_SQL}) p LEFT JOIN {_LOOKUP} l ON p.country_code = l.lookup_code
GROUP BY p.country_code, l.country_name
"""

UNMATCHED_CASE_CODES_SQL = f"""
SELECT country_code, count(*) AS n_records
FROM (SELECT DISTINCT topic, "partition", "offset", country_code FROM ({DECODED_CASES_SQL})
      WHERE country_code IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM country_lookup l WHERE l.country_code = c.country_code)
GROUP BY country_code
"""

DUPLICATE_LOOKUP_CODES_SQL = """
SELECT country_code, count(*) AS n_rows, count(DISTINCT country_name) AS n_names
FROM country_lookup WHERE country_code IS NOT NULL
GROUP BY country_code HAVING count(*) >= 2
"""

LATE_CASE_MESSAGES_SQL = f"""
SELECT DISTINCT "partition", "offset", country_code, location, "eventTimeLong",
       "timestamp" AS broker_time,
       round((epoch_us("timestamp") - "eventTimeLong" * 1000) / 1000.0) / 1000.0 AS lag_seconds
FROM ({DECODED_CASES_SQL})
WHERE "eventTimeLong" IS NOT NULL
  AND epoch_us("timestamp") - "eventTimeLong" * 1000 > 3600000000
"""

STREAM_HOURLY_CASE_COUNTS_SQL = f"""
SELECT country_code, to_timestamp(floor("eventTimeLong" / 3600000) * 3600) AS window_start,
       count(*) AS n_records, max(confirmed) AS max_confirmed
FROM (SELECT DISTINCT topic, "partition", "offset", country_code, "eventTimeLong", confirmed
      FROM ({DECODED_CASES_SQL})
      WHERE country_code IS NOT NULL AND "eventTimeLong" IS NOT NULL)
GROUP BY 1, 2
"""

DEDUPE_CASE_DELIVERIES_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM case_messages
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

STREAM_DEDUPE_CASE_DELIVERIES_SQL = DEDUPE_CASE_DELIVERIES_SQL

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS n_records, count(DISTINCT "offset") AS n_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) - count(DISTINCT "offset") AS n_redelivered
FROM case_messages GROUP BY topic, "partition"
"""

REPLAY_CASES_FROM_TIMESTAMP_SQL = """
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m."timestampType"
FROM case_messages m
JOIN (SELECT topic, "partition", min("offset") AS first_offset FROM case_messages
      WHERE "timestamp" >= TIMESTAMPTZ '2026-05-01 00:00:00+00' GROUP BY topic, "partition") f
  ON m.topic = f.topic AND m."partition" = f."partition"
WHERE m."offset" >= f.first_offset
"""

RELAY_CASE_MESSAGES_SQL = """
SELECT decode(key) AS key, decode(value) AS value FROM case_messages
"""
