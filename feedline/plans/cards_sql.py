"""DuckDB SQL stating what the card security queries return."""

_DATED_SQL = r"""
SELECT DISTINCT "partition" AS p, "offset" AS o, f[1] AS card, f[3] AS merchant, t,
       CAST(epoch(try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS sec,
       coalesce(regexp_full_match(trim(f[11], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(f[11], ' ') AS HUGEINT) = 1, false) AS flagged
FROM (SELECT *, decode(value) AS t, string_split(decode(value), '|') AS f FROM txn_messages)
WHERE len(f) >= 11 AND f[1] <> '' AND regexp_full_match(f[2], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH r AS (SELECT * FROM ({_DATED_SQL}) WHERE merchant <> ''),
first AS (SELECT card, min(sec) AS fraud FROM r WHERE flagged GROUP BY card)
SELECT merchant, count(DISTINCT card) AS n_cards,
       count(DISTINCT card) FILTER (fraud > sec AND fraud - sec <= 2592000) AS n_exposed,
       n_exposed / n_cards AS exposed_share
FROM r LEFT JOIN first USING (card) GROUP BY merchant HAVING n_exposed > 0
"""

HOLD_CARDS_AFTER_FRAUD_SQL = f"""
WITH r AS ({_DATED_SQL})
SELECT p AS "partition", o AS "offset", card AS cc_num, t AS value FROM r
WHERE EXISTS (SELECT 1 FROM r f WHERE f.flagged AND f.card = r.card AND r.sec > f.sec AND r.sec - f.sec <= 86400)
"""
