"""DuckDB SQL stating what the object-inventory and notice queries return."""

PLAN_JSON_TRANSFER_SQL = """
SELECT object_key, matched,
       CASE WHEN matched THEN 'archive/' || basename END AS target_key,
       matched AND count(*) FILTER (WHERE matched) OVER (PARTITION BY basename) > 1 AS collision
FROM (SELECT object_key, contains(lower(object_key), '.json') AS matched,
             string_split(object_key, '/')[-1] AS basename FROM objects)
"""

DECODE_OBJECT_EVENTS_SQL = """
SELECT event_id, CAST(i AS INTEGER) AS record_index, received_at, bucket, object_key,
       's3a://' || bucket || '/' || object_key AS uri
FROM (
  SELECT event_id, received_at, i,
         json_extract_string(recs, '$[' || i || '].s3.bucket.name') AS bucket,
         url_decode(replace(json_extract_string(recs, '$[' || i || '].s3.object.key'), '+', ' ')) AS object_key
  FROM (
    SELECT event_id, received_at, recs, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS i
    FROM (SELECT event_id, received_at,
                 json_extract(CASE WHEN json_valid(body) THEN body END, '$.Records') AS recs
          FROM object_events)
    WHERE json_type(recs) = 'ARRAY'))
"""

UNNOTIFIED_OBJECTS_SQL = f"""
SELECT object_key, size, last_modified FROM objects o
WHERE NOT EXISTS (SELECT 1 FROM ({DECODE_OBJECT_EVENTS_SQL}) e
                  WHERE e.bucket = 'intake-landing-q7' AND e.object_key = o.object_key)
"""

OBJECT_INVENTORY_BY_PREFIX_SQL = """
SELECT folder, extension, count(*) AS n_objects, sum(size) AS total_bytes
FROM (SELECT size,
             CASE WHEN len(string_split(object_key, '/')) >= 3 THEN string_split(object_key, '/')[2] END AS folder,
             CASE WHEN contains(string_split(object_key, '/')[-1], '.')
                  THEN lower(string_split(string_split(object_key, '/')[-1], '.')[-1]) ELSE '' END AS extension
      FROM objects)
GROUP BY folder, extension
"""
