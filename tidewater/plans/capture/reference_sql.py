"""Reference SQL (DuckDB dialect) stating what each captured-status job returns."""

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"
_PUNCT = r"[\p{P}\p{S}]"
_DIGIT = r"\p{Nd}"


def _int_field(path: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '{path}') AS BIGINT) END"


STATUSES = f"""
usable AS (
  SELECT seq, body FROM post_stream
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
),
statuses AS (
  SELECT CAST(json_extract(body, '$.id') AS BIGINT) AS id, seq, body FROM usable
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(body, '$.id') AS BIGINT) ORDER BY seq) = 1
),
flat AS (
  SELECT id, seq,
         CASE WHEN regexp_full_match(body ->> '$.timestamp_ms', '-?[0-9]+') THEN epoch_ms(CAST(body ->> '$.timestamp_ms' AS BIGINT)) END AS created_at,
         replace(replace(body ->> '$.text', '“', '"'), '”', '"') AS text,
         body ->> '$.lang' AS lang,
         CASE WHEN json_type(body, '$.possibly_sensitive') = 'BOOLEAN' THEN CAST(body ->> '$.possibly_sensitive' AS BOOLEAN) END AS possibly_sensitive,
         {_int_field('$.user.id')} AS user_id,
         body ->> '$.user.screen_name' AS user_screen_name,
         {_int_field('$.user.followers_count')} AS user_followers_count,
         {_int_field('$.user.friends_count')} AS user_friends_count,
         CAST(json_extract(body, '$.coordinates.coordinates[0]') AS DOUBLE) AS point_lon,
         CAST(json_extract(body, '$.coordinates.coordinates[1]') AS DOUBLE) AS point_lat,
         body ->> '$.place.country_code' AS place_country_code,
         body ->> '$.place.place_type' AS place_type,
         CASE WHEN json_type(body, '$.entities.hashtags') = 'ARRAY' THEN json_extract_string(body, '$.entities.hashtags[*].text') END AS hashtags,
         CASE WHEN regexp_full_match(body ->> '$.timestamp_ms', '-?[0-9]+') THEN CAST(body ->> '$.timestamp_ms' AS BIGINT) END AS ms
  FROM statuses
)"""

_FLAT_COLUMNS = ("id, seq, created_at, text, lang, possibly_sensitive, user_id, user_screen_name, user_followers_count, "
                 "user_friends_count, point_lon, point_lat, place_country_code, place_type, hashtags")

CAPTURED_POSTS_FLATTEN = f"WITH {STATUSES} SELECT {_FLAT_COLUMNS} FROM flat"

CAPTURED_LANGUAGE_COUNTS = f"WITH {STATUSES} SELECT lang, CAST(count(*) AS BIGINT) AS posts FROM flat GROUP BY lang"

SENSITIVE_FLAG_POSTS = f"WITH {STATUSES} SELECT id, possibly_sensitive FROM flat WHERE possibly_sensitive IS NOT NULL"

FOLLOWER_RANGE = f"""WITH {STATUSES}
SELECT CAST(count(user_followers_count) AS BIGINT) AS statuses, min(user_followers_count) AS min,
       avg(user_followers_count) AS mean, max(user_followers_count) AS max FROM flat"""

FOLLOWER_QUARTILES = f"""WITH {STATUSES}
SELECT 'followers' AS column, CAST(min(user_followers_count) AS DOUBLE) AS min,
       quantile_cont(user_followers_count, 0.25) AS q1, quantile_cont(user_followers_count, 0.5) AS median,
       avg(user_followers_count) AS mean, quantile_cont(user_followers_count, 0.75) AS q3,
       CAST(max(user_followers_count) AS DOUBLE) AS max FROM flat
UNION ALL
SELECT 'friends', CAST(min(user_friends_count) AS DOUBLE), quantile_cont(user_friends_count, 0.25),
       quantile_cont(user_friends_count, 0.5), avg(user_friends_count), quantile_cont(user_friends_count, 0.75),
       CAST(max(user_friends_count) AS DOUBLE) FROM flat"""

STOPWORD_REMOVAL = f"""WITH {STATUSES},
stops AS (
  SELECT lang AS stop_lang, list(DISTINCT lower(trim(term))) AS stops FROM (
    SELECT term, lang FROM word_lists WHERE category = 'stop'
    UNION ALL SELECT term, 'es' FROM word_lists WHERE category = 'stop_custom')
  GROUP BY lang)
SELECT id, lang,
       array_to_string(list_filter(regexp_split_to_array(text, '{_WS}'),
         lambda t: t <> '' AND NOT list_contains(COALESCE(stops, []),
                   regexp_replace(regexp_replace(lower(t), '^\\p{{P}}+', ''), '\\p{{P}}+$', ''))), ' ') AS clean_text
FROM flat LEFT JOIN stops ON stops.stop_lang = flat.lang"""

CAPTURED_TERM_FREQUENCIES = f"""WITH {STATUSES},
t AS (SELECT unnest(regexp_split_to_array(lower(text), '{_WS}')) AS term FROM flat),
f AS (SELECT term, CAST(count(*) AS BIGINT) AS freq FROM t WHERE length(term) >= 3 GROUP BY term)
SELECT term, freq, CAST(row_number() OVER (ORDER BY freq DESC, term ASC) AS INTEGER) AS rank FROM f WHERE freq >= 75"""

CAPTURED_BIGRAM_TOP = f"""WITH {STATUSES},
stop AS (SELECT list(DISTINCT lower(trim(term))) AS stops FROM word_lists
         WHERE (category = 'stop' AND lang = 'es') OR category = 'stop_custom'),
tok AS (
  SELECT list_filter(regexp_split_to_array(regexp_replace(regexp_replace(lower(text), '{_DIGIT}', '', 'g'), '{_PUNCT}', '', 'g'), '{_WS}'),
                     lambda w: w <> '' AND NOT list_contains(stops, w)) AS toks
  FROM flat, stop
),
g AS (SELECT unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS bigram FROM tok
      WHERE len(toks) >= 2),
f AS (SELECT bigram, CAST(count(*) AS BIGINT) AS freq FROM g GROUP BY bigram)
SELECT bigram, freq, CAST(row_number() OVER (ORDER BY freq DESC, bigram ASC) AS INTEGER) AS rank FROM f
ORDER BY freq DESC, bigram ASC LIMIT 75"""

CAPTURED_SENTIMENT = f"""WITH {STATUSES},
lex AS (SELECT lower(trim(term)) AS term, max(CASE WHEN category = 'positive' THEN 1 ELSE 0 END) AS pos,
               max(CASE WHEN category = 'negative' THEN 1 ELSE 0 END) AS neg
        FROM word_lists WHERE lang = 'en' AND category IN ('positive', 'negative') GROUP BY 1),
en AS (SELECT id, list_filter(regexp_split_to_array(lower(text), '{_WS}'), lambda t: length(t) >= 3) AS toks
       FROM flat WHERE lang = 'en'),
t AS (SELECT id, unnest(toks) AS term FROM en),
s AS (SELECT t.id, sum(COALESCE(pos, 0)) AS p, sum(COALESCE(neg, 0)) AS n FROM t LEFT JOIN lex ON lex.term = t.term GROUP BY t.id)
SELECT en.id, CAST(len(toks) AS INTEGER) AS tokens,
       CASE WHEN len(toks) > 0 THEN COALESCE(s.p, 0) / len(toks) END AS positivity,
       CASE WHEN len(toks) > 0 THEN COALESCE(s.n, 0) / len(toks) END AS negativity,
       CASE WHEN len(toks) > 0 THEN (COALESCE(s.p, 0) - COALESCE(s.n, 0)) / len(toks) END AS sentiment
FROM en LEFT JOIN s ON s.id = en.id"""

POLAR_POSTS = f"SELECT * FROM ({CAPTURED_SENTIMENT}) WHERE sentiment IS NOT NULL AND sentiment <> 0"

JOY_WORD_COUNTS = f"""WITH {STATUSES},
joy AS (SELECT DISTINCT lower(trim(term)) AS term FROM word_lists WHERE category = 'joy'),
w AS (SELECT regexp_replace(regexp_replace(unnest(regexp_split_to_array(lower(text), '{_WS}')), '^\\p{{P}}+', ''), '\\p{{P}}+$', '') AS term
      FROM flat WHERE lang = 'en')
SELECT w.term, CAST(count(*) AS BIGINT) AS freq FROM w JOIN joy ON joy.term = w.term WHERE w.term <> '' GROUP BY w.term"""


def _centered_histogram(value: str, lower: str, upper: str) -> str:
    return f"""WITH {STATUSES},
v AS (SELECT CAST({value} AS DOUBLE) AS x FROM flat WHERE {value} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM v),
e AS (SELECT lo, hi, w, CASE WHEN hi > lo THEN w / 2 + floor((lo - w / 2) / w) * w ELSE lo END AS e0 FROM b),
n AS (SELECT *, CASE WHEN hi > lo THEN greatest(CAST(ceil((hi - e0) / w) AS BIGINT), 1) ELSE 1 END AS nb FROM e),
c AS (SELECT CASE WHEN hi > lo THEN least(greatest(CAST(ceil((x - e0) / w) AS BIGINT), 1), nb) ELSE 1 END AS bin,
             count(*) AS cnt FROM v, n GROUP BY 1)
SELECT CAST(s.bin AS INTEGER) AS bin,
       CASE WHEN nb = 1 THEN e0 ELSE e0 + (s.bin - 1) * w END AS {lower},
       CASE WHEN nb = 1 AND w = 0 THEN hi ELSE e0 + s.bin * w END AS {upper},
       CAST(COALESCE(c.cnt, 0) AS BIGINT) AS count
FROM n, range(1, nb + 1) s(bin) LEFT JOIN c ON c.bin = s.bin"""


FRIEND_COUNT_HISTOGRAM = _centered_histogram("user_friends_count", "lower", "upper")
CAPTURE_TIME_HISTOGRAM = _centered_histogram("ms", "lower_ms", "upper_ms")


def _density_curve(values: str) -> str:
    return f"""
v AS ({values}),
st AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd,
              quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v),
h AS (SELECT *, 0.9 * CASE WHEN iqr > 0 AND sd > 0 THEN least(sd, iqr / 1.34) WHEN sd > 0 THEN sd
                           WHEN iqr > 0 THEN iqr / 1.34 ELSE 1.0 END * pow(n, -0.2) AS bw FROM st),
g AS (SELECT CAST(k AS INTEGER) AS point, lo + k * (hi - lo) / 511 AS x FROM h, range(0, 512) r(k) WHERE n > 0)
SELECT g.point, g.x, sum(exp(-0.5 * pow((g.x - v.x) / bw, 2)) / sqrt(2 * pi())) / (n * bw) AS density, bw AS bandwidth
FROM g, v, h GROUP BY g.point, g.x, n, bw"""


FOLLOWER_DENSITY_CURVE = (f"WITH {STATUSES}, " + _density_curve(
    "SELECT CAST(user_followers_count AS DOUBLE) AS x FROM flat WHERE user_followers_count IS NOT NULL"))

SENTIMENT_DENSITY_CURVE = "\nUNION ALL\n".join(
    f"SELECT '{score}' AS score, * FROM (WITH s AS ({CAPTURED_SENTIMENT}), "
    + _density_curve(f"SELECT {score} AS x FROM s WHERE {score} IS NOT NULL") + ")"
    for score in ("positivity", "negativity", "sentiment"))

CAPTURED_HASHTAG_DAILY = f"""WITH {STATUSES},
tags AS (
  SELECT DISTINCT id, CAST(created_at AS DATE) AS day, lang, lower(t) AS tag
  FROM flat, unnest(hashtags) AS u(t) WHERE t IS NOT NULL
)
SELECT day, lang, tag, CAST(count(*) AS BIGINT) AS posts FROM tags GROUP BY day, lang, tag
"""

CAPTURED_CLEAN_TERM_MATRIX = f"""WITH {STATUSES},
t AS (SELECT id, unnest(regexp_split_to_array(regexp_replace(regexp_replace(lower(text), '{_DIGIT}', '', 'g'), '{_PUNCT}', '', 'g'), '{_WS}')) AS term
      FROM flat WHERE text IS NOT NULL),
s AS (SELECT DISTINCT lower(trim(term)) AS term FROM word_lists WHERE category = 'stop' AND lang = 'es' OR category = 'stop_custom')
SELECT id, term, CAST(count(*) AS BIGINT) AS tf FROM t WHERE length(term) >= 3 AND term NOT IN (SELECT term FROM s) GROUP BY id, term"""
