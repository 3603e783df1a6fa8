"""Captured post statuses: classification of raw stream bodies and parsing under a declared schema.

A body is usable when it is exactly one JSON object with a numeric (integer) top-level ``id``.
Fields are read with ``from_json`` under the declared schema; a mistyped field becomes null
without losing the rest of the status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_quotes
from .tables import read_table

POST_STREAM_SCHEMA = "seq bigint, received_at timestamp, body string"

# The status fields the analyses read; anything else in the body is ignored.
STATUS_SCHEMA = (
    "id bigint, created_at string, timestamp_ms string, text string, lang string, possibly_sensitive boolean, "
    "user struct<id: bigint, screen_name: string, followers_count: bigint, friends_count: bigint>, "
    "geo struct<type: string, coordinates: array<double>>, "
    "coordinates struct<type: string, coordinates: array<double>>, "
    "place struct<place_type: string, country_code: string, "
    "bounding_box struct<type: string, coordinates: array<array<array<double>>>>>, "
    "entities struct<hashtags: array<struct<text: string, indices: array<int>>>>"
)

BLANK_TEXT = r"^\s*$"


def read_post_stream(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "post_stream", POST_STREAM_SCHEMA)


def read_json_docs(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """Statuses saved one document per file (``seq, received_at, body``), for :func:`classify`.

    Each file is read whole (``wholetext``), so a body spanning lines stays one message.
    ``received_at`` is the file's modification time and ``seq`` increases with (modification
    time, path): a range-partitioned sort followed by ``monotonically_increasing_id``, so the
    numbers are unique and ordered (not consecutive) without passing every file through one task.
    """
    docs = (spark.read.option("pathGlobFilter", glob).text(folder, wholetext=True)
            .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_modification_time").alias("received_at")))
    ordered = docs.orderBy("received_at", "_path")
    return ordered.select(F.monotonically_increasing_id().alias("seq"), "received_at", "body")


def read_saved_files(spark: SparkSession, folder: str) -> DataFrame:
    """Text files named by a number, such as ``126530.txt``: ``file_no`` and their whole ``content``."""
    files = spark.read.option("pathGlobFilter", "*.txt").text(folder, wholetext=True)
    number = F.regexp_extract(F.col("_metadata.file_name"), r"\A([0-9]+)\.txt\z", 1).try_cast("bigint")
    return files.select(number.alias("file_no"), F.col("value").alias("content")).where("file_no is not null")


def saved_statuses(files: DataFrame) -> DataFrame:
    """The wide table of statuses in saved files (``file_no``, ``content``), each id once, from its first place.

    A file may hold several statuses, since a restarted capture appends to it. Files that do not wholly
    consist of JSON objects give none. ``file_no`` takes the place of ``seq``.
    """
    objects = files.select("file_no", F.posexplode(json_objects(F.col("content"))).alias("place", "body"))
    stream = objects.select(F.struct("file_no", "place").alias("seq"), F.lit(None).cast("timestamp").alias("received_at"), "body")
    return captured_statuses(stream).withColumn("seq", F.col("seq.file_no")).withColumnRenamed("seq", "file_no")


def is_one_json_value(body: Column) -> Column:
    """Whether the body is exactly one JSON value, by the strict grammar.

    The body is read as the first item of an array with a marker behind it: the marker is the second
    item only if the body is one whole value with nothing but white space around it.
    """
    marker = "end-of-message-7f3a"
    items = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{marker}"]')))
    return F.coalesce(F.try_variant_get(items, "$[1]", "string") == marker, F.lit(False))


# Stands for a place between two objects; the grammar allows it nowhere unescaped.
CUT = "\x1e"
JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def json_objects(text: Column) -> Column:
    """The JSON objects that ``text`` consists of, one after another, with or without white space between.

    Null unless the whole text is at least one such object: a text cut off in its last one has none.
    Strings are matched as units, so braces inside them do not cut; every piece is then parsed.
    """
    marked = F.regexp_replace(text, rf"({JSON_STRING})|(\}})[ \t\r\n]*(?=\{{)", f"$1$2{CUT}")
    pieces = F.transform(F.split(marked, rf"(?<=\}}){CUT}"), lambda piece: F.replace(piece, F.lit(CUT), F.lit("")))
    whole = F.forall(pieces, lambda piece: F.ltrim(piece, F.lit(" \t\r\n")).startswith("{") & is_one_json_value(piece))
    return F.when(~text.contains(CUT) & whole, pieces)


def parse_body(body: Column) -> Column:
    return F.from_json(body, STATUS_SCHEMA)


def body_kind(body: Column, parsed: Column) -> Column:
    """'status', or why not: 'blank', 'malformed' (not exactly one JSON value) or 'notice'."""
    return (F.when(body.isNull() | body.rlike(BLANK_TEXT), F.lit("blank"))
            .when(~is_one_json_value(body), F.lit("malformed"))
            .when(F.regexp_replace(body, r"^\s+", "").startswith("{") & parsed.getField("id").isNotNull(), F.lit("status"))
            .otherwise(F.lit("notice")))


def classify(stream: DataFrame) -> DataFrame:
    """``seq, received_at, body, kind, s`` where ``s`` is the parsed status struct."""
    parsed = parse_body(F.col("body"))
    return stream.select("seq", "received_at", "body", parsed.alias("s")).withColumn(
        "kind", body_kind(F.col("body"), F.col("s")))


def status_columns(s: Column) -> list[Column]:
    """The flat status columns, in published order, from the parsed struct."""
    ts = F.timestamp_millis(s.getField("timestamp_ms").try_cast("bigint"))
    point = s.getField("coordinates").getField("coordinates")
    return [
        s.getField("id").alias("id"),
        F.col("seq"),
        ts.alias("created_at"),
        normalize_quotes(s.getField("text")).alias("text"),
        s.getField("lang").alias("lang"),
        s.getField("possibly_sensitive").alias("possibly_sensitive"),
        s.getField("user").getField("id").alias("user_id"),
        s.getField("user").getField("screen_name").alias("user_screen_name"),
        s.getField("user").getField("followers_count").alias("user_followers_count"),
        s.getField("user").getField("friends_count").alias("user_friends_count"),
        point[0].alias("point_lon"),
        point[1].alias("point_lat"),
        s.getField("place").getField("country_code").alias("place_country_code"),
        s.getField("place").getField("place_type").alias("place_type"),
        F.transform(s.getField("entities").getField("hashtags"), lambda h: h.getField("text")).alias("hashtags"),
    ]


FLAT_COLUMNS = ("id", "seq", "created_at", "text", "lang", "possibly_sensitive", "user_id", "user_screen_name",
                "user_followers_count", "user_friends_count", "point_lon", "point_lat", "place_country_code",
                "place_type", "hashtags")


def located_statuses(stream: DataFrame) -> DataFrame:
    """``id, created_at, text, lang, lon, lat`` of the statuses with a place, each id from its lowest seq.

    The place is the point in ``coordinates`` or else the middle of the place's bounding box.
    """
    s = F.col("s")
    point = s.getField("coordinates").getField("coordinates")
    corners = F.flatten(s.getField("place").getField("bounding_box").getField("coordinates"))
    middle = lambda i: (F.array_min(F.transform(corners, lambda p: F.get(p, i))) + F.array_max(F.transform(corners, lambda p: F.get(p, i)))) / 2
    has_point = F.get(point, 0).isNotNull() & F.get(point, 1).isNotNull()
    place = [F.when(has_point, F.get(point, i)).otherwise(middle(i)).alias(c) for i, c in enumerate(("lon", "lat"))]
    usable = classify(stream).where(F.col("kind") == "status").select(*status_columns(s), *place)
    fields = [F.min_by(c, "seq").alias(c) for c in ("created_at", "text", "lang", "lon", "lat")]
    return usable.groupBy("id").agg(*fields).where("lon is not null and lat is not null")


def first_copies(statuses: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """One row per ``key``: the row with the lowest ``order``.

    ``min_by`` over a struct is a partial aggregate, so a status delivered many times is reduced
    inside each task before the shuffle.
    """
    others = [c for c in statuses.columns if c != key]
    agg = statuses.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
    return agg.select(key, *[F.col(f"_first.{c}").alias(c) for c in others])


def captured_statuses(stream: DataFrame) -> DataFrame:
    """The wide table of usable statuses, each id once, from its lowest seq.

    Fields are read before the copies are reduced, and each is an aggregate of its own: a job that
    uses one column shuffles the ids with that column, not the messages.
    """
    usable = classify(stream).where(F.col("kind") == "status").select(*status_columns(F.col("s")))
    fields = [F.min_by(c, "seq").alias(c) for c in FLAT_COLUMNS if c not in ("id", "seq")]
    return usable.groupBy("id").agg(F.min("seq").alias("seq"), *fields)
