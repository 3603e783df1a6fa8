"""Mixing sources to target weights: blocks of words drawn per output shard.

Each source's texts are packed behind each other into blocks of a fixed number of words. A source's
target gives its number of slots in the mix; every slot falls into one of the output shards at random,
so a shard's counts per source are multinomial while each source still ends within a block of its target.
A pseudorandom permutation of the source's block numbers turns slots into blocks, and a join by block
number fetches those. A source that gives more than it has begins the same permutation again.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.work_tables import stored
from tidewater.operators.text import global_row_numbers

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 14
#: Rows of a source are packed in groups of about this many, so that no source is one task's work.
GROUP_ROWS = 4_000
#: About this many slots are numbered by one task.
TASK_SLOTS = 1 << 20
#: Rounds of the permutation of block numbers.
ROUNDS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Per source: its rank, ``source_size`` and ``target`` words.

    Sources in code point order (null last) get the weights in turn and share ``share`` times all
    words. Targets stop at ``most`` times the source's size, and the excess is shared again by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_numbers(totals, [F.asc_nulls_last("source")], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", F.col("rank").cast("long").alias("rank"),
                                  weight.cast("double").alias("weight")), "sources")
    most_words = (F.col("source_size") * most).cast("double")
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:  # ends when no further source reaches its limit; each round reads a row per source
        full = F.col("weight") * level >= most_words if capped >= 0 else F.lit(False)
        n, held, weight_left = ranked.agg(F.count_if(full), F.sum(F.when(full, most_words).otherwise(0.0)),
                                          F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if n == capped or not weight_left:
            break
        capped, level = n, (wanted - held) / weight_left
    target = F.least(most_words, F.col("weight") * level) if weight_left else most_words
    return ranked.select("source", "rank", "source_size", target.alias("target"))


def permuted(number: Column, size: Column, *keys: Column) -> Column:
    """The image of ``number`` (from 0, below ``size``) under a permutation of those numbers, one for each ``keys``.

    Every round pairs each number with its mirror image about a random point and swaps about half of the
    pairs; both numbers of a pair toss the same coin, so no round merges two.
    """
    def swapped(n: Column, point: Column) -> Column:
        mirror = F.pmod(point - n, size)
        return F.when(F.xxhash64(*keys, point, F.greatest(n, mirror)) % 2 == 0, mirror).otherwise(n)

    points = F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)), lambda turn: F.pmod(F.xxhash64(*keys, turn), size))
    return F.aggregate(points, number, swapped)


def drawn_slots(sources: DataFrame, block_words: int, most: int, seed: int) -> DataFrame:
    """The mix as slots: ``rank`` of the source, ``shard`` of the output, and the ``block`` to put there."""
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    phase = F.pmod(F.xxhash64("rank", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)  # rounds up or down at random
    slots = F.least(F.floor(F.col("target") * blocks / F.col("source_size") + phase), most * blocks)
    wanted = stored(sources.where("source_size > 0 and target > 0").select("rank", blocks.alias("blocks"), slots.alias("slots")), "slots")
    total = wanted.agg(F.sum("slots")).first()[0] or 0
    begins = wanted.where("slots > 0").select("rank", "blocks", "slots", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(TASK_SLOTS))).alias("begin"))
    last = F.least(F.col("slots"), F.col("begin") + TASK_SLOTS) - 1
    each = begins.repartition(1 + int(total) // TASK_SLOTS, "rank", "begin").select("rank", "blocks", F.explode(F.sequence("begin", last)).alias("slot"))
    shard = F.pmod(F.xxhash64("rank", "slot", F.lit(seed + 1)), F.lit(1 + int(total) // SHARD_SLOTS))
    block = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("rank"), F.lit(seed + 2))
    return each.select("rank", shard.alias("shard"), block.alias("block"))


def packed_pieces(sizes: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """Pieces of the texts by block: ``row``, ``rank``, ``block``, ``piece_start`` (word in the text) and ``words``.

    Texts are packed in the order of ``place``, which depends on their content and not on how they were read.
    A text without words is one piece of no words in a block of its own.
    """
    groups = 1 + sizes.count() // GROUP_ROWS
    placed = (sizes.join(sources.select("source", "rank"), sizes["source"].eqNullSafe(sources["source"]))
              .select("row", "place", "size", "rank", F.pmod("place", F.lit(groups)).alias("group")))
    before = Window.partitionBy("rank").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    begins = (placed.groupBy("rank", "group").agg(F.sum("size").alias("words"))
              .select("rank", "group", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("begin")))
    inner = Window.partitionBy("rank", "group").orderBy("place", "row").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("begin") + F.sum("size").over(inner) - F.col("size")
    placed = placed.join(begins, ["rank", "group"]).select("row", "rank", "size", start.alias("start"))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    pieces = placed.select("row", "rank", "size", "start", F.explode(
        F.when(F.col("size") > 0, F.sequence(first, last)).otherwise(F.array(-1 - F.col("row")))).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    empty = F.col("size") == 0
    return pieces.select("row", "rank", "block", F.when(empty, 0).otherwise(begin - F.col("start")).alias("piece_start"),
                         F.when(empty, 0).otherwise(end - begin).alias("words"))


def _drawn_pieces(rows: DataFrame, weights, share, most, block_words, seed) -> tuple[DataFrame, DataFrame]:
    sizes = rows.select("row", "place", "source", "size")
    sources = stored(source_targets(sizes, weights, share, most), "sources")
    times = drawn_slots(sources, block_words, most, seed).groupBy("rank", "block").agg(F.count(F.lit(1)).alias("times"))
    # The planner takes the drawn blocks for as small as the table of sources that they are made from.
    pieces = packed_pieces(sizes, sources, block_words).hint("merge").join(times, ["rank", "block"], "left")
    return sources, pieces.withColumn("times", F.coalesce("times", F.lit(0)))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
             block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """How many words the mix takes of each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``taken``, which is at
    most ``most`` times the size. A null text has no words; rows with a null source are a source of
    their own, the last; repeated rows count each. The same table gives the same mix, however it is read.
    """
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("place"),
                              F.monotonically_increasing_id().alias("row")), "mix")
    sources, pieces = _drawn_pieces(rows, weights, share, most, block_words, seed)
    taken = pieces.groupBy("row").agg(F.sum(F.col("words") * F.col("times")).cast("long").alias("taken"))
    return (rows.join(taken, "row").join(sources.drop("rank"), rows["source"].eqNullSafe(sources["source"]))
            .select("doc_id", rows["source"], "size", "source_size", "target", "taken"))


def mix_texts(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
              block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The mixed rows themselves: each text cut to its drawn words, those drawn twice standing twice.

    Keeps all columns of ``docs``; ``n_chars``, if there, is counted anew. A text drawn whole keeps its
    white space, one drawn twice follows itself after a line break, and one of which nothing is
    drawn leaves the mix. Texts without words cannot be drawn and stay as they are.
    """
    names = docs.columns
    columns = [f"column_{i}" for i in range(len(names))]  # no column can clash with those made here
    of = dict(zip(names, columns, strict=True))
    content, source = (F.col(of[c]) for c in ("text", "source"))
    key = content if "doc_id" not in of else F.struct(of["doc_id"], of["text"])
    rows = stored(docs.toDF(*columns).select("*", word_count(content).alias("size"), F.xxhash64(key).alias("place"),
                                             F.monotonically_increasing_id().alias("row")), "mix")
    _, pieces = _drawn_pieces(rows.select("row", "place", source.alias("source"), "size"), weights, share, most, block_words, seed)
    piece = F.struct("piece_start", "words", "times")
    drawn = pieces.groupBy("row").agg(F.min("times").alias("least"), F.max("times").alias("most"),
                                      F.sort_array(F.collect_list(piece)).alias("pieces"))
    words = F.regexp_extract_all(content, F.lit(rf"[\x20\x09-\x0D]*{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    joined = rows.join(drawn, "row").withColumn(
        "words", F.when(F.col("least") != F.col("most"), words))

    def passed(n: int) -> Column:
        chosen = F.filter("pieces", lambda p: p["times"] >= n)
        parts = F.transform(chosen, lambda p: F.array_join(
            F.slice("words", (p["piece_start"] + 1).cast("int"), p["words"].cast("int")), ""))
        return F.when(F.col("least") >= n, content).when(F.col("most") >= n, F.array_join(parts, ""))

    text = F.when(F.col("size") == 0, content).otherwise(F.concat_ws("\n", *(passed(n + 1) for n in range(most))))
    mixed = joined.where("size = 0 or most > 0").withColumn(of["text"], text)
    if "n_chars" in names:
        mixed = mixed.withColumn(of["n_chars"], F.length(of["text"]).cast(docs.schema["n_chars"].dataType))
    return mixed.select(*columns).toDF(*names)
