"""Lookup of misspelt addresses, and a join of texts by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.functions.text import normal_address
from sanitas.session import cut_lineage
from sanitas.sources.tables import ADDRESS_KEY


def nearest_spelling(keys: DataFrame, points: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each address key, the gazetteer point in its zip area with the same house number
    whose address takes the fewest single-character edits, at most ``max_edits``; ties go to
    the smallest point_id. Keys without such a point get nulls.

    Only addresses of one house number in one zip area are compared with each other, each
    spelling once."""
    def spelled(df, zip_code):
        text = normal_address(F.col("address"))
        return df.select("*", text.alias("_text"), zip_code.alias("_zip"),
                         F.nullif(F.regexp_extract(text, "^[0-9]+", 0), F.lit("")).alias("_house"))

    keyed = spelled(keys, F.substring("zip", 1, 5))
    place = F.struct("point_id", "latitude", "longitude")
    known = (spelled(points, F.col("zip")).groupBy("_zip", "_house", F.col("_text").alias("_known"))
             .agg(F.min(place).alias("_point")))
    pairs = keyed.select("_zip", "_house", "_text").distinct().join(known, ["_zip", "_house"]).withColumn(
        "_edits", F.levenshtein("_text", "_known", max_edits)).where("_edits >= 0")
    best = pairs.groupBy("_zip", "_text").agg(F.min(F.struct("_edits", "_point")).alias("_best"))
    return keyed.join(best, ["_zip", "_text"], "left").select(
        *ADDRESS_KEY, "_best._point.point_id", "_best._point.latitude", "_best._point.longitude",
        F.col("_best._edits").alias("distance"))


def similar_texts(texts: DataFrame, group: str, max_edits: int = 2, ratio: int = 1) -> DataFrame:
    """For each text the others of its ``group`` that are at most ``max_edits`` single-character
    edits away and ``ratio`` times as common: the group, text, other and distance.

    ``texts`` has distinct (``group``, text) of 2 * ``max_edits`` characters or more, with the
    counts fewest and most; ``most`` of the other is compared with ``fewest`` of the text. An edit changes at most two of the pairs of neighbouring characters of a text, its
    ends included. So of any 2 * ``max_edits`` + 1 such pairs, texts within reach share one, also
    if each text shows only its rarest. Only texts that meet there are compared."""
    shown = 2 * max_edits + 1
    # A pair that comes twice in a text is two different ones.
    letters = F.split(F.concat(F.lit("\x02"), "text", F.lit("\x03")), "")
    grams = texts.select(group, "text", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.char_length("text")), lambda i: F.concat(F.get(letters, i), F.get(letters, i + 1)))).alias("_at", "_gram"))
    grams = grams.groupBy(group, "text", "_gram").agg(F.count(F.lit(1)).alias("_times")).select(
        group, "text", "_gram", F.explode(F.sequence(F.lit(1).cast("long"), "_times")).alias("_no"))
    key = [group, "_gram", "_no"]
    rare = grams.join(grams.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")), key)
    rare = rare.groupBy(group, "text").agg(F.slice(F.sort_array(F.collect_list(F.struct("_n", "_gram", "_no"))), 1, shown).alias("_rare"))
    met = rare.join(texts, [group, "text"]).select(group, "text", F.char_length("text").alias("_size"), "fewest", "most", F.explode(
        F.transform("_rare", lambda g: F.struct(g["_gram"], g["_no"]))).alias("_key"))
    met = cut_lineage(met, "spelling")
    other = met.select(group, "_key", F.col("text").alias("other"), F.col("_size").alias("_other"), F.col("most").alias("_most"))
    pairs = met.join(other, [group, "_key"]).where(
        (F.col("text") != F.col("other")) & (F.abs(F.col("_size") - F.col("_other")) <= max_edits) & (F.col("_most") >= ratio * F.col("fewest")))
    return (pairs.select(group, "text", "other").distinct()
            .withColumn("distance", F.levenshtein("text", "other", max_edits)).where("distance >= 0"))
