"""Find the curated errors whose descriptions share most words with an open error's."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dfelake.steps import once

#: Shares of an error's words, rarest first, that look for similar errors. The last takes in all words.
WORD_SHARES = (0.25, 0.5, 1.0)


def description_words(text: Column) -> Column:
    """The distinct runs of letters and digits in lower case; none for NULL."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.array_distinct(F.coalesce(found, F.array().cast("array<string>")))


def curated_errors(curated: DataFrame) -> DataFrame:
    """For each error its last curated row, if that has both a cause and a fix."""
    last = curated.where("id_error IS NOT NULL").groupBy("id_error").agg(
        F.max_by(F.struct("description", "causa_raiz", "correcao"), "line_no").alias("row")
    )
    return last.where("row.causa_raiz IS NOT NULL AND row.correcao IS NOT NULL").select("id_error", "row.description")


def similar_errors(errors: DataFrame, curated: DataFrame, root: str, most: int = 3) -> DataFrame:
    """The ``most`` curated errors most similar to each error: shared words divided by all words of both.

    Both tables have ``id_error`` and ``description``. Curated errors are
    found through an index from word to error. An error looks up its rarest
    words first. Errors that share none of those can only be so similar; once
    the last place is taken by a better one, its common words, which nearly
    all descriptions hold, need not be looked up. Rounds are stored below ``root``.
    """
    spark = errors.sparkSession
    known = once(spark, f"{root}/curated", lambda: curated.select(
        F.col("id_error").alias("similar_id_error"), description_words(F.col("description")).alias("known")
    ))
    index = known.select("similar_id_error", F.explode("known").alias("word"))
    usage = index.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    words = errors.select("id_error", F.explode(description_words(F.col("description"))).alias("word"))
    words = words.join(usage, "word", "left").groupBy("id_error").agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word"))), lambda x: x["word"]).alias("words")
    )
    open_errors, done = once(spark, f"{root}/errors", lambda: words), []
    place = Window.partitionBy("id_error").orderBy(F.desc("similarity"), "similar_id_error")
    for i, share in enumerate(WORD_SHARES):
        n_words = F.size("words")
        n_used = F.ceil(n_words * share).cast("int")
        looked = open_errors.select("id_error", F.explode(F.slice("words", F.lit(1), n_used)).alias("word"))
        pairs = looked.join(index, "word").select("id_error", "similar_id_error").distinct()
        pairs = pairs.join(open_errors, "id_error").join(known, "similar_id_error")
        shared = F.size(F.array_intersect("words", "known"))
        similarity = shared / (n_words + F.size("known") - shared)
        ranked = pairs.select("id_error", "similar_id_error", similarity.alias("similarity"), ((n_words - n_used) / n_words).alias("others"))
        ranked = ranked.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= most)
        ranked = once(spark, f"{root}/round{i}", lambda rows=ranked: rows)
        if share < 1:
            settled = ranked.where((F.col("rank") == most) & (F.col("similarity") > F.col("others"))).select("id_error")
            open_errors = open_errors.join(settled, "id_error", "left_anti")
            ranked = ranked.join(settled, "id_error", "left_semi")
        done.append(ranked.select("id_error", "rank", "similar_id_error", "similarity"))
    return reduce(DataFrame.unionByName, done)
