"""Reference SQL (DuckDB dialect) stating what each post-export job returns."""

from ..capture.reference_sql import STATUSES

# Unicode white space as Java's Unicode \s defines it.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"
_HASHTAG = r"#[\p{L}\p{Nd}_]+"
_PUNCT = r"[\p{P}\p{S}]"
_DIGIT = r"\p{Nd}"

_EXPORT_COLUMNS = ("post_id", "date", "hour", "user_name", "nickname", "bio", "text", "favs", "rts", "lat", "lon",
                   "country", "place_on_bio", "profile_picture", "followers", "following", "listed", "lang", "post_url")

POST_EXPORT_CLEAN = "SELECT date, hour, text, lat, lon, lang FROM post_export WHERE lat IS NOT NULL AND lon IS NOT NULL"

POST_EXPORT_CSV_ROUNDTRIP = (r"SELECT date, hour, regexp_replace(text, '[^\x{00}-\x{FF}]', '?', 'g') AS text, lat, lon, lang "
                             "FROM post_export WHERE lat IS NOT NULL AND lon IS NOT NULL")

POST_EXPORT_MISSING_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS rows FROM post_export" for c in _EXPORT_COLUMNS)

POST_HEAD_TAIL_SAMPLE = """
(SELECT * FROM post_export ORDER BY post_id ASC LIMIT 500)
UNION ALL
(SELECT * FROM post_export ORDER BY post_id DESC LIMIT 500)
"""

POST_HASHTAGS = f"""
WITH p AS (SELECT DISTINCT post_id, text FROM post_export),
t AS (SELECT post_id, regexp_extract_all(text, '{_HASHTAG}') AS tags FROM p)
SELECT post_id, CAST(generate_subscripts(tags, 1) AS INTEGER) AS position, unnest(tags) AS tag
FROM t WHERE len(tags) > 0
"""

POST_TERM_DOCUMENT_MATRIX = f"""
WITH p AS (SELECT DISTINCT post_id, text FROM post_export),
t AS (SELECT post_id, unnest(regexp_split_to_array(lower(text), '{_WS}')) AS term FROM p)
SELECT post_id, term, CAST(count(*) AS BIGINT) AS tf FROM t WHERE length(term) >= 3 GROUP BY post_id, term
"""

KEYWORD_POST_SEARCH = "SELECT post_id, text FROM post_export WHERE text IS NOT NULL AND regexp_matches(text, 'fiesta', 'i')"

_STOPS = """stops AS (SELECT lang AS stop_lang, list(DISTINCT lower(trim(term))) AS stops
                 FROM word_lists WHERE category = 'stop' GROUP BY lang)"""

POST_TEXT_CLEANING = f"""
WITH {_STOPS},
p AS (SELECT DISTINCT post_id, lang, text FROM post_export),
s1 AS (
  SELECT post_id, lang, text,
         regexp_replace(lower(translate(text, '/@|', '   ')), '{_DIGIT}', '', 'g') AS t,
         COALESCE(stops, []) AS stops
  FROM p LEFT JOIN stops ON stops.stop_lang = p.lang
),
s2 AS (
  SELECT post_id, lang, text,
         regexp_replace(array_to_string(list_filter(regexp_extract_all(t, '\\p{{L}}+|[^\\p{{L}}]+'),
                        lambda seg: NOT list_contains(stops, seg)), ''), '{_PUNCT}', '', 'g') AS t
  FROM s1
)
SELECT post_id, lang,
       CASE WHEN text IS NULL THEN NULL ELSE
         trim(regexp_replace(array_to_string(list_filter(regexp_split_to_array(t, '{_WS}'),
              lambda w: w <> '' AND w NOT IN ('https', 'tco', 'com')), ' '), '{_WS}', ' ', 'g')) END AS clean_text
FROM s2
"""

_TIMED = """
timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN regexp_full_match(hour, '[0-9]{1,2}:[0-9]{2}')
                   AND CAST(split_part(hour, ':', 1) AS INTEGER) <= 23 AND CAST(split_part(hour, ':', 2) AS INTEGER) <= 59
              THEN CAST(split_part(hour, ':', 1) AS INTEGER) * 60 + CAST(split_part(hour, ':', 2) AS INTEGER) END AS mins
  FROM post_export
)"""

WHEN_POSTS_PER_MINUTE = f"""
WITH {_TIMED}
SELECT CAST(d AS TIMESTAMP) + to_minutes(mins) AS time, d AS date, CAST(count(*) AS BIGINT) AS posts
FROM timed WHERE d IS NOT NULL AND mins IS NOT NULL AND d BETWEEN DATE '2016-04-14' AND DATE '2016-04-22'
GROUP BY 1, 2
"""

POSTS_PER_MINUTE_BY_LANGUAGE = f"""
WITH {_TIMED}
SELECT CAST(d AS TIMESTAMP) + to_minutes(mins) AS time, lang, CAST(count(*) AS BIGINT) AS posts
FROM timed WHERE d IS NOT NULL AND mins IS NOT NULL
GROUP BY 1, 2
"""


def _hashtag_terms(source: str, keys: str) -> str:
    """Cleaned hashtag terms counted per ``keys``; ``source`` yields the keys, ``lang`` and ``text``."""
    return f"""
WITH {_STOPS},
p AS (SELECT src.*, COALESCE(stops, []) AS stops FROM ({source}) src LEFT JOIN stops ON stops.stop_lang = src.lang),
t AS (SELECT {keys}, stops, unnest(list_transform(regexp_extract_all(text, '{_HASHTAG}'),
             lambda x: regexp_replace(lower(x), '{_DIGIT}', '', 'g'))) AS tag FROM p),
u AS (SELECT {keys}, regexp_replace(tag, '{_PUNCT}', '', 'g') AS term FROM t WHERE NOT list_contains(stops, substr(tag, 2)))
SELECT {keys}, term, CAST(count(*) AS BIGINT) AS freq FROM u
WHERE term NOT IN ('https', 'tco', 'com') AND length(term) >= 3
GROUP BY {keys}, term
"""


_ONE_DAY = "SELECT lang, text FROM post_export WHERE lang = 'es' AND date = '2016-04-14'"

WHAT_POSTS_TOP_HASHTAGS = f"SELECT term, freq FROM ({_hashtag_terms(_ONE_DAY, 'lang')}) ORDER BY freq DESC, term ASC LIMIT 25"

_LANG_DAYS = """
SELECT lang, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, text FROM post_export
WHERE lang IN ('es', 'en', 'pt', 'da', 'fr', 'it', 'de', 'tr', 'nl', 'hu', 'fi', 'ru', 'sv')
  AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
"""

HASHTAG_TOP_PER_LANGUAGE_DAY = f"""
SELECT lang, day, CAST(rank AS INTEGER) AS rank, term, freq FROM (
  SELECT lang, day, term, freq, row_number() OVER (PARTITION BY lang, day ORDER BY freq DESC, term ASC) AS rank
  FROM ({_hashtag_terms(_LANG_DAYS, 'lang, day')})
) WHERE rank <= 10
"""

_BOX = "lat IS NOT NULL AND lon IS NOT NULL AND lon > -12 AND lon < 7 AND lat > 35 AND lat < 44"


def _binned(where: str, hx: float, hy: float, m: int) -> str:
    return f"""
pts AS (SELECT lon, lat FROM post_export WHERE {where}),
g AS (SELECT min(lon) - 1.5 * {hx} AS ax, (max(lon) + 1.5 * {hx} - (min(lon) - 1.5 * {hx})) / ({m} - 1) AS dx,
             min(lat) - 1.5 * {hy} AS ay, (max(lat) + 1.5 * {hy} - (min(lat) - 1.5 * {hy})) / ({m} - 1) AS dy,
             count(*) AS n FROM pts),
u AS (SELECT (lon - ax) / dx AS ux, (lat - ay) / dy AS uy FROM pts, g),
f AS (SELECT CAST(floor(ux) AS INTEGER) AS i, CAST(floor(uy) AS INTEGER) AS j, ux - floor(ux) AS fx, uy - floor(uy) AS fy FROM u),
c AS (
  SELECT i AS ix, j AS iy, (1 - fx) * (1 - fy) AS w FROM f
  UNION ALL SELECT i + 1, j, fx * (1 - fy) FROM f
  UNION ALL SELECT i, j + 1, (1 - fx) * fy FROM f
  UNION ALL SELECT i + 1, j + 1, fx * fy FROM f
),
b AS (SELECT ix, iy, sum(w) AS weight FROM c WHERE w > 0 GROUP BY ix, iy)"""


POST_GRID_BINNING = f"""
WITH {_binned(_BOX, 0.001, 0.001, 100)}
SELECT CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy, ax + ix * dx AS x, ay + iy * dy AS y, weight FROM b, g
"""


def _density(where: str, hx: float, hy: float, m: int) -> str:
    return f"""
{_binned(where, hx, hy, m)},
kx0 AS (SELECT l, exp(-0.5 * pow(l * dx / {hx}, 2)) AS k FROM g,
        range(-CAST(least(floor(3.4 * {hx} / dx), {m} - 1) AS BIGINT), CAST(least(floor(3.4 * {hx} / dx), {m} - 1) AS BIGINT) + 1) r(l)),
ky0 AS (SELECT l, exp(-0.5 * pow(l * dy / {hy}, 2)) AS k FROM g,
        range(-CAST(least(floor(3.4 * {hy} / dy), {m} - 1) AS BIGINT), CAST(least(floor(3.4 * {hy} / dy), {m} - 1) AS BIGINT) + 1) r(l)),
kx AS (SELECT l, k / ((SELECT sum(k) FROM kx0) * (SELECT dx FROM g)) AS k FROM kx0),
ky AS (SELECT l, k / ((SELECT sum(k) FROM ky0) * (SELECT dy FROM g)) AS k FROM ky0),
cx AS (SELECT b.ix + kx.l AS ix, b.iy, sum(b.weight * kx.k) AS weight FROM b, kx
       WHERE b.ix + kx.l >= 0 AND b.ix + kx.l < {m} GROUP BY 1, 2),
cy AS (SELECT cx.ix, cx.iy + ky.l AS iy, sum(cx.weight * ky.k) AS weight FROM cx, ky
       WHERE cx.iy + ky.l >= 0 AND cx.iy + ky.l < {m} GROUP BY 1, 2),
d AS (SELECT CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy, ax + ix * dx AS x, ay + iy * dy AS y,
             weight / n AS density FROM cy, g WHERE weight / n > 0)"""


POST_DENSITY_GRID = f"WITH {_density(_BOX, 0.0045, 0.0068, 1000)} SELECT * FROM d"

_WHERE_FILTER = (_BOX + " AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "AND CAST(try_strptime(date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2016-04-14' AND DATE '2016-04-22' "
                 "AND text IS NOT NULL")

WHERE_POSTS_DENSITY = f"""
WITH {_density(_WHERE_FILTER, 0.001, 0.001, 100)},
k AS (SELECT * FROM d WHERE density >= 0.001),
mm AS (SELECT min(density) AS lo, max(density) AS hi FROM k)
SELECT ix, iy, x, y, density, CASE WHEN hi > lo THEN (density - lo) / (hi - lo) ELSE 0.0 END AS scaled FROM k, mm
"""

LANGUAGE_DAY_DIGEST = f"""
WITH names(name, code) AS (VALUES ('Spanish', 'es'), ('English', 'en'), ('Portuguese', 'pt'), ('Danish', 'da'), ('French', 'fr'), ('Italian', 'it'), ('German', 'de'), ('Turkish', 'tr'), ('Dutch', 'nl'), ('Hungarian', 'hu'), ('Finnish', 'fi'), ('Russian', 'ru'), ('Swedish', 'sv')),
minutes AS ({POSTS_PER_MINUTE_BY_LANGUAGE}),
days AS (SELECT lang, CAST(time AS DATE) AS day, CAST(sum(posts) AS BIGINT) AS posts, arg_min(time, (-posts, time)) AS busiest_minute
         FROM minutes GROUP BY 1, 2),
tags AS (SELECT * FROM ({HASHTAG_TOP_PER_LANGUAGE_DAY}) WHERE rank = 1)
SELECT name AS language, days.day, posts, busiest_minute, term AS top_hashtag, freq AS top_freq
FROM days JOIN names ON code = days.lang LEFT JOIN tags ON tags.lang = days.lang AND tags.day = days.day
"""

DASHBOARD_POSTS_UNIFIED = f"""WITH {STATUSES},
exported AS (
  SELECT DISTINCT post_id, try_strptime(date || ' ' || hour, '%Y-%m-%d %H:%M') AS time, text, lang, lon, lat FROM post_export
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(hour, '[0-9]{{1,2}}:[0-9]{{2}}') AND try_strptime(date || ' ' || hour, '%Y-%m-%d %H:%M') IS NOT NULL
),
boxes AS (
  SELECT id, list_transform(flatten(CAST(json_extract(body, '$.place.bounding_box.coordinates') AS DOUBLE[][][])), lambda p: p[1]) AS lons,
         list_transform(flatten(CAST(json_extract(body, '$.place.bounding_box.coordinates') AS DOUBLE[][][])), lambda p: p[2]) AS lats
  FROM statuses
),
captured AS (
  SELECT id AS post_id, time_bucket(INTERVAL 1 minute, created_at) AS time, text, lang,
         CASE WHEN point_lon IS NOT NULL AND point_lat IS NOT NULL THEN point_lon ELSE (list_min(lons) + list_max(lons)) / 2 END AS lon,
         CASE WHEN point_lon IS NOT NULL AND point_lat IS NOT NULL THEN point_lat ELSE (list_min(lats) + list_max(lats)) / 2 END AS lat
  FROM flat JOIN boxes USING (id) WHERE created_at IS NOT NULL
)
SELECT post_id, 'export' AS source, time, CAST(time AS DATE) AS date, text, lang, lon, lat FROM exported
UNION ALL
SELECT post_id, 'capture', time, CAST(time AS DATE), text, lang, lon, lat FROM captured
WHERE lon IS NOT NULL AND lat IS NOT NULL AND post_id NOT IN (SELECT post_id FROM exported)"""
