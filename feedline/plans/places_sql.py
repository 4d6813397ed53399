"""DuckDB SQL stating what the queries on case figures per place return."""

from feedline.plans.cases_sql import DECODED_CASES_SQL
from feedline.plans.feeds_sql import DECODED_REPORTS_SQL, typed_reports_sql

_PLACED = f"""
SELECT lower(trim(country_code, ' ')) AS code, lower(trim(location, ' ')) AS place, latitude, longitude, confirmed, dead,
       velocity_confirmed, "eventTimeLong" AS ms, "timestamp" AS t, "partition" AS p, "offset" AS o
FROM ({DECODED_CASES_SQL}) WHERE country_code IS NOT NULL AND location IS NOT NULL AND "eventTimeLong" IS NOT NULL
"""
_CURRENT = f"""
SELECT * FROM ({_PLACED}) QUALIFY row_number() OVER (PARTITION BY code, place ORDER BY ms DESC, t DESC, p DESC, o DESC) = 1
"""

# Totals are taken afresh on every day from each place's last record so far.
DAILY_NEW_CASES_PER_COUNTRY_SQL = f"""
WITH r AS (SELECT *, DATE '1970-01-01' + CAST(floor(ms / 86400000) AS INTEGER) AS day FROM ({_PLACED})
           WHERE confirmed IS NOT NULL AND ms BETWEEN -62135596800000 AND 253402300799999),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY code, place, day ORDER BY ms DESC, t DESC, p DESC, o DESC) = 1),
spans AS (SELECT code, day, lead(day) OVER (PARTITION BY code, place ORDER BY day) AS until, confirmed FROM last),
days AS (SELECT DISTINCT code, day FROM r),
totals AS (SELECT d.code, d.day, b.back, coalesce(sum(s.confirmed), 0) AS total
           FROM days d CROSS JOIN (VALUES (0), (1), (7)) b(back) LEFT JOIN spans s
             ON s.code = d.code AND s.day <= d.day - b.back AND (s.until IS NULL OR s.until > d.day - b.back)
           GROUP BY ALL)
SELECT code AS country_code, day, max(total) FILTER (back = 0) AS confirmed,
       max(total) FILTER (back = 0) - max(total) FILTER (back = 1) AS new_confirmed,
       (max(total) FILTER (back = 0) - max(total) FILTER (back = 7)) / 7.0::DOUBLE AS avg_new_7d
FROM totals GROUP BY code, day
"""

RECONCILE_COUNTRY_TOTALS_SQL = f"""
WITH typed AS (SELECT r.*, m.t, m.p, m.o FROM (
    SELECT *, row_number() OVER () AS n FROM ({typed_reports_sql(f"SELECT * FROM ({DECODED_REPORTS_SQL})")})) r
  JOIN (SELECT "timestamp" AS t, "partition" AS p, "offset" AS o, row_number() OVER () AS n FROM ({DECODED_REPORTS_SQL})) m USING (n)),
regions AS (SELECT lower(trim(iso2, ' ')) AS code, confirmed FROM typed WHERE report_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(iso2, ' ')), coalesce(admin_region1, ''), coalesce(admin_region2, '')
                             ORDER BY report_date DESC, t DESC, p DESC, o DESC) = 1),
a AS (SELECT code, count(*) AS n, sum(confirmed) AS s FROM ({_CURRENT}) WHERE code <> '' GROUP BY code),
b AS (SELECT code, count(*) AS n, sum(confirmed) AS s FROM regions WHERE code <> '' GROUP BY code)
SELECT coalesce(a.code, b.code) AS country_code, coalesce(a.n, 0) AS n_places, coalesce(b.n, 0) AS n_regions,
       a.s AS cases_confirmed, b.s AS reports_confirmed, a.s - b.s AS difference
FROM a FULL JOIN b ON a.code = b.code
"""

CASES_NEAR_SITES_SQL = f"""
WITH places AS (SELECT * FROM ({_CURRENT}) WHERE abs(latitude) <= 90 AND isfinite(longitude)),
sites AS (SELECT site_id, latitude, longitude, row_number() OVER () AS n FROM site_registry),
near AS (
  SELECT n, confirmed, dead, 2 * 6371 * asin(least(1, sqrt(
      pow(sin(radians(p.latitude - s.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(p.longitude - s.longitude) / 2), 2)))) AS km
  FROM sites s, places p WHERE abs(s.latitude) <= 90 AND isfinite(s.longitude) AND abs(s.latitude - p.latitude) < 1)
SELECT any_value(site_id) AS site_id, count(km) AS n_places, coalesce(sum(confirmed), 0) AS confirmed,
       coalesce(sum(dead), 0) AS dead, min(km) AS nearest_km
FROM sites LEFT JOIN (SELECT * FROM near WHERE km <= 50) USING (n) GROUP BY n
"""

OUTBREAK_AREAS_SQL = f"""
WITH RECURSIVE p AS (
  SELECT code, place, latitude, longitude, velocity_confirmed AS new, row_number() OVER (ORDER BY code, place) AS n FROM ({_CURRENT})
  WHERE velocity_confirmed > 0 AND abs(latitude) <= 90 AND isfinite(longitude)),
links AS (
  SELECT p.n AS a, q.n AS b FROM p, p q WHERE abs(p.latitude - q.latitude) < 1 AND 2 * 6371 * asin(least(1, sqrt(
      pow(sin(radians(p.latitude - q.latitude) / 2), 2)
      + cos(radians(p.latitude)) * cos(radians(q.latitude)) * pow(sin(radians(p.longitude - q.longitude) / 2), 2)))) <= 50),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT p.code AS country_code, p.place AS location, f.code AS area_country_code, f.place AS area_location, n_places, new_confirmed
FROM (SELECT r.a, min(r.b) AS first, count(*) AS n_places, CAST(sum(q.new) AS BIGINT) AS new_confirmed
      FROM reach r JOIN p q ON q.n = r.b GROUP BY r.a) t
JOIN p ON p.n = t.a JOIN p f ON f.n = t.first
"""
