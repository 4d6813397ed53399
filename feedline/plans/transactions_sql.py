"""DuckDB SQL stating what the transaction queries return."""

_FIELDS = "(SELECT *, decode(value) AS t, string_split(decode(value), '|') AS f FROM txn_messages)"
_FLAGGED = ("(len(f) >= 11 AND regexp_full_match(trim(f[11], ' '), '[+-]?[0-9]+') "
            "AND TRY_CAST(trim(f[11], ' ') AS HUGEINT) = 1)")

SPLIT_TRANSACTION_FIELDS_SQL = f"""
SELECT "partition", "offset", f[1] AS cc_num,
       CASE WHEN len(f) >= 11 THEN f[11] END AS is_fraud,
       CAST(len(f) AS INTEGER) AS n_fields
FROM {_FIELDS}
"""

ROUTE_FLAGGED_TRANSACTIONS_SQL = f"""
SELECT f[1] AS cc_num, t AS value FROM {_FIELDS}
WHERE t IS NOT NULL AND {_FLAGGED}
"""

FLAGGED_CARD_SUMMARY_SQL = f"""
SELECT cc_num, count(*) AS n_records, sum(CAST(flagged AS BIGINT)) AS n_flagged,
       sum(CASE WHEN flagged THEN amount END) AS flagged_amount
FROM (
  SELECT DISTINCT topic, "partition", "offset", f[1] AS cc_num, {_FLAGGED} AS flagged,
         CASE WHEN regexp_full_match(trim(f[5], ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN TRY_CAST(trim(f[5], ' ') AS DOUBLE) END AS amount
  FROM {_FIELDS} WHERE t IS NOT NULL AND len(f) >= 11)
GROUP BY cc_num HAVING sum(CAST(flagged AS BIGINT)) > 0
"""

IMPOSSIBLE_CARD_TRAVEL_SQL = r"""
WITH parts AS (SELECT DISTINCT "partition" AS p, "offset" AS o, string_split(decode(value), '|') AS f FROM txn_messages),
located AS (
  SELECT p, o, f[1] AS card, CAST(epoch(try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS sec,
         radians(TRY_CAST(trim(f[9], ' ') AS DOUBLE)) AS lat, radians(TRY_CAST(trim(f[10], ' ') AS DOUBLE)) AS lon
  FROM parts WHERE regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND regexp_full_match(trim(f[9], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(trim(f[10], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
pairs AS (
  SELECT *, lag(p) OVER w AS pp, lag(o) OVER w AS po, sec - lag(sec) OVER w AS seconds, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM located WHERE sec IS NOT NULL AND abs(degrees(lat)) <= 90 AND abs(degrees(lon)) <= 180
  WINDOW w AS (PARTITION BY card ORDER BY sec, p, o))
SELECT p AS "partition", o AS "offset", card AS cc_num, pp AS prev_partition, po AS prev_offset, seconds,
       6371 * acos(greatest(-1, least(1, sin(lat) * sin(lat0) + cos(lat) * cos(lat0) * cos(lon - lon0)))) AS km
FROM pairs WHERE km > 100 AND km * 3600 > seconds * 900
"""
