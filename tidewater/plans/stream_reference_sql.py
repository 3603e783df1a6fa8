"""Reference SQL (DuckDB dialect) for the final state of the streaming capture jobs."""

from .capture.reference_sql import STATUSES

_BOX = dict(west=-11.949371, south=35.650688, east=4.354341, north=44.144845)

GEOFENCED = f"""{STATUSES},
pts AS (
  SELECT id, seq, body, ms,
         CAST(json_extract(body, '$.coordinates.coordinates[0]') AS DOUBLE) AS plon,
         CAST(json_extract(body, '$.coordinates.coordinates[1]') AS DOUBLE) AS plat,
         CAST(json_extract(body, '$.place.bounding_box.coordinates') AS DOUBLE[][][]) AS ring
  FROM flat JOIN statuses USING (id, seq)
),
boxed AS (
  SELECT *, list_min(list_transform(flatten(ring), lambda p: p[1])) AS min_lon,
            list_max(list_transform(flatten(ring), lambda p: p[1])) AS max_lon,
            list_min(list_transform(flatten(ring), lambda p: p[2])) AS min_lat,
            list_max(list_transform(flatten(ring), lambda p: p[2])) AS max_lat
  FROM pts
),
kept AS (
  SELECT id, seq, body, ms, plon IS NOT NULL AND plat IS NOT NULL AS by_point,
         CASE WHEN plon IS NOT NULL AND plat IS NOT NULL THEN plon END AS lon,
         CASE WHEN plon IS NOT NULL AND plat IS NOT NULL THEN plat END AS lat
  FROM boxed
  WHERE CASE
    WHEN plon IS NOT NULL AND plat IS NOT NULL
      THEN plon BETWEEN {_BOX['west']} AND {_BOX['east']} AND plat BETWEEN {_BOX['south']} AND {_BOX['north']}
    WHEN len(flatten(ring)) > 0
      THEN COALESCE(min_lon <= {_BOX['east']} AND max_lon >= {_BOX['west']} AND min_lat <= {_BOX['north']}
                    AND max_lat >= {_BOX['south']}, false)
    ELSE false END
)"""

STREAM_GEOFENCE = f"WITH {GEOFENCED} SELECT id, seq, lon, lat, by_point FROM kept"

STREAM_CAPTURE_ARCHIVE = f"""WITH {GEOFENCED}
SELECT id, seq, epoch_ms(ms) AS created_at, CAST(epoch_ms(ms) AS DATE) AS date, body FROM kept"""

STREAM_ARCHIVE_DELETIONS = f"""WITH {GEOFENCED},
deleted AS (
  SELECT DISTINCT CAST(json_extract(body, '$.delete.status.id') AS BIGINT) AS id FROM post_stream
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
             AND NOT COALESCE(json_type(body, '$.id') IN ('BIGINT', 'UBIGINT'), false)
             AND json_type(body, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') END
)
SELECT id, seq, epoch_ms(ms) AS created_at, CAST(epoch_ms(ms) AS DATE) AS date, body FROM kept
WHERE id NOT IN (SELECT id FROM deleted)"""

STREAM_CORRUPT_QUARANTINE = """
WITH k AS (
  SELECT seq, body,
         CASE WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'blank'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                        AND COALESCE(json_type(body, '$.id') IN ('BIGINT', 'UBIGINT'), false) END THEN 'status'
              ELSE 'notice' END AS kind
  FROM post_stream
)
SELECT seq, kind, body FROM k WHERE kind <> 'status'
"""

STREAM_POSTS_PER_MINUTE = f"""WITH {GEOFENCED}
SELECT time_bucket(INTERVAL 1 minute, epoch_ms(ms)) AS time, CAST(time_bucket(INTERVAL 1 minute, epoch_ms(ms)) AS DATE) AS date,
       CAST(count(DISTINCT id) AS BIGINT) AS posts
FROM kept WHERE ms IS NOT NULL GROUP BY 1, 2"""

STREAM_HASHTAGS_PER_MINUTE = f"""WITH {GEOFENCED},
t AS (SELECT DISTINCT id, time_bucket(INTERVAL 1 minute, epoch_ms(ms)) AS minute,
             lower(unnest(json_extract_string(body, '$.entities.hashtags[*].text'))) AS tag FROM kept WHERE ms IS NOT NULL)
SELECT minute, tag, CAST(count(*) AS BIGINT) AS posts FROM t WHERE tag IS NOT NULL GROUP BY minute, tag"""
