"""DuckDB SQL stating what the report, geo and post queries return."""

DAILY_REPORT_FIELDS = ["ID", "Updated", "Confirmed", "ConfirmedChange", "Deaths", "DeathsChange",
                       "Recovered", "RecoveredChange", "Latitude", "Longitude", "ISO2", "ISO3",
                       "Country_Region", "AdminRegion1", "AdminRegion2"]

# Payload text when it is one JSON object, else null.
_OBJECT_TEXT = ("(SELECT *, CASE WHEN json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT' "
                "THEN t END AS j FROM (SELECT *, decode(value) AS t FROM {table}))")

DECODED_REPORTS_SQL = f"""
SELECT "timestamp", "partition", "offset",
       {", ".join(f'json_extract_string(j, \'$.{f}\') AS "{f}"' for f in DAILY_REPORT_FIELDS)}
FROM {_OBJECT_TEXT.format(table="report_messages")}
"""

_REPORT_COLS = ", ".join(f'"{f}"' for f in DAILY_REPORT_FIELDS)

LAND_DAILY_REPORT_MESSAGES_SQL = f"SELECT {_REPORT_COLS} FROM ({DECODED_REPORTS_SQL})"

LATEST_DAILY_REPORT_PER_ID_SQL = f"""
SELECT {_REPORT_COLS} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY "ID"
      ORDER BY CASE WHEN regexp_full_match("Updated", '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                    THEN try_strptime("Updated", '%m/%d/%Y') END DESC NULLS LAST,
               "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({DECODED_REPORTS_SQL}) WHERE "ID" IS NOT NULL)
WHERE rn = 1
"""

LAND_GEO_MESSAGES_SQL = f"""
SELECT json_extract_string(j, '$.city') AS city,
       json_extract_string(j, '$.countryCode') AS "countryCode",
       json_extract_string(j, '$.postalCode') AS "postalCode",
       json_extract_string(j, '$.countryName') AS "countryName",
       json_extract_string(j, '$.lat') AS latitude,
       json_extract_string(j, '$.long') AS longitude
FROM {_OBJECT_TEXT.format(table="geo_messages")}
"""

RELAY_POST_VALUES_SQL = "SELECT decode(value) AS value FROM post_messages"

_BIGINT_OK = ("(coalesce(json_type(j, '{p}'), 'NULL') IN ('NULL', 'BIGINT') OR "
              "(json_type(j, '{p}') = 'UBIGINT' AND "
              "TRY_CAST(json_extract_string(j, '{p}') AS HUGEINT) <= 9223372036854775807))")
_POST_OK = " AND ".join([
    _BIGINT_OK.format(p="$.id"),
    "coalesce(json_type(j, '$.user'), 'NULL') IN ('NULL', 'OBJECT')",
    _BIGINT_OK.format(p="$.user.id"),
    "coalesce(json_type(j, '$.entities'), 'NULL') IN ('NULL', 'OBJECT')",
    "coalesce(json_type(j, '$.entities.hashtags'), 'NULL') IN ('NULL', 'ARRAY')",
    "coalesce(list_bool_and(list_transform(json_extract(j, '$.entities.hashtags[*]'), "
    "lambda x: coalesce(json_type(x), 'NULL') IN ('NULL', 'OBJECT'))), TRUE)",
])

EXTRACT_POST_TEXT_SQL = f"""
SELECT CASE WHEN j IS NOT NULL AND {_POST_OK} THEN json_extract_string(j, '$.text') END AS value
FROM {_OBJECT_TEXT.format(table="post_messages")}
WHERE t LIKE '%created_at%'
"""

_COUNT = "CASE WHEN regexp_full_match(trim({c}, ' '), '-?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END"
_DECIMAL = ("CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            "THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END")
_DATE = ("CASE WHEN regexp_full_match(\"Updated\", '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
         "THEN CAST(try_strptime(\"Updated\", '%m/%d/%Y') AS DATE) END")


def typed_reports_sql(source: str, keep: str = "") -> str:
    """Typed daily report columns over a query with the fifteen text columns, after the columns in ``keep``."""
    counts = zip(["Confirmed", "ConfirmedChange", "Deaths", "DeathsChange", "Recovered", "RecoveredChange"],
                 ["confirmed", "confirmed_change", "deaths", "deaths_change", "recovered", "recovered_change"])
    return f"""
SELECT {keep}"ID" AS id, {_DATE} AS report_date,
       {", ".join(f'{_COUNT.format(c=chr(34) + c + chr(34))} AS {n}' for c, n in counts)},
       {_DECIMAL.format(c='"Latitude"')} AS latitude, {_DECIMAL.format(c='"Longitude"')} AS longitude,
       "ISO2" AS iso2, "ISO3" AS iso3, "Country_Region" AS country_region,
       "AdminRegion1" AS admin_region1, "AdminRegion2" AS admin_region2
FROM ({source})
"""


TYPE_DAILY_REPORT_MESSAGES_SQL = typed_reports_sql(LAND_DAILY_REPORT_MESSAGES_SQL)

REPORT_DAILY_TOTALS_SQL = f"""
SELECT report_date, country_region, count(*) AS n_reports, sum(confirmed) AS confirmed,
       sum(deaths) AS deaths, sum(recovered) AS recovered
FROM ({typed_reports_sql(LATEST_DAILY_REPORT_PER_ID_SQL)})
GROUP BY report_date, country_region
"""

QUARANTINE_GEO_PAYLOADS_SQL = f"""
SELECT "partition", "offset", t AS payload,
       CASE WHEN value IS NULL THEN 'null_value' WHEN octet_length(value) = 0 THEN 'empty'
            ELSE 'malformed' END AS reason
FROM {_OBJECT_TEXT.format(table="geo_messages")}
WHERE j IS NULL
"""
