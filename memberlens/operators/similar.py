"""Join of texts that differ by a few letters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _parts(texts: DataFrame, name: str, parts: int, places: list[tuple[int, int, int]]) -> DataFrame:
    """(group, ``name``, length, number, part): what each text holds where a segment of a shorter one would lie.

    A text of ``length`` characters is cut into ``parts`` nearly equal
    segments, later ones taking the remainder. ``places`` lists how much
    shorter that text is, the number of its segment and how far that has moved.
    """
    kinds = [F.struct(*[F.lit(v).alias(k) for k, v in zip(("less", "number", "move"), place, strict=True)]) for place in places]
    number, length = F.col("place.number"), F.char_length("text") - F.col("place.less")
    short = parts - F.col("length") % parts
    size = F.floor(F.col("length") / parts)
    start = size * number + F.greatest(number - short, F.lit(0)) + F.col("place.move")
    segments = texts.select("*", F.explode(F.array(*kinds)).alias("place")).withColumn("length", length).where("length >= 0")
    spans = segments.select(
        "group", F.col("text").alias(name), "length", number.alias("number"), start.cast("int").alias("start"),
        (size + (number >= short).cast("int")).cast("int").alias("size"),
    ).where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.char_length(name)))
    return spans.select("group", name, "length", "number", F.substr(name, F.col("start") + 1, "size").alias("part"))


def moved_segments(edits: int) -> list[tuple[int, int, int]]:
    """(characters that the shorter text has less, number of its segment, move) for each place where a longer text may hold one."""
    places = []
    for less in range(edits + 1):
        for number in range(edits + 1):
            after = edits - number
            moves = range(max(-number, less - after), min(number, less + after) + 1)
            places += [(less, number, move) for move in moves]
    return places


def within_edits(texts: DataFrame, group: str, text: str, edits: int = 2) -> DataFrame:
    """Pairs (``group``, a, b, distance) of different texts of one group that at most ``edits`` edits turn into each other.

    An edit inserts, deletes or replaces one character. Cut the shorter text
    of such a pair into ``edits + 1`` segments: no edit touches one of them,
    and on either side of it lie at most as many edits as segments. So the
    longer text holds it, moved by no more places than that from where it was
    as counted from the start, and likewise as counted from the end.
    Texts are joined on those segments, and only what meets there is compared;
    a large group is never paired with itself. Each pair comes once, in no
    particular order; repeated rows change nothing, and NULLs match nothing.

    The segments are many times the texts, which size estimates miss; so they
    are always sorted and merged, never collected and broadcast.
    """
    texts = texts.select(F.col(group).alias("group"), F.col(text).alias("text")).where("group IS NOT NULL AND text IS NOT NULL").distinct()
    parts = edits + 1
    shorter = _parts(texts, "a", parts, [(0, number, 0) for number in range(parts)])
    longer = _parts(texts, "b", parts, moved_segments(edits))
    met = shorter.join(longer.hint("merge"), ["group", "length", "number", "part"]).where(
        (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    )
    near = met.select("group", "a", "b", F.levenshtein("a", "b", edits).alias("distance")).where("distance >= 0")
    return near.distinct().withColumnRenamed("group", group)
