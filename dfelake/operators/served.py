"""What users thought of the answers they were shown, by where those answers came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANSWER = ["origem", "confianca"]


def answers_by_time(history: DataFrame) -> DataFrame:
    """The answer that each error was given at each run time.

    Of several the one of the greatest version, then of the smallest origin and confidence, NULL first.
    """
    by_version = history.where("id_error IS NOT NULL").groupBy("id_error", "data_execucao", "versao")
    by_version = by_version.agg(F.min(F.struct(*ANSWER)).alias("answer"))
    best = by_version.groupBy("id_error", "data_execucao").agg(F.max(F.struct("versao", "answer")).alias("best"))
    return best.select("id_error", F.col("data_execucao").alias("time"), F.col("best.answer").alias("answer"))


def with_served_answer(feedback: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``answer``: the last one the error was given at or before ``data_feedback``; NULL if there is none.

    Feedback and answers are put on one time line and the last answer is
    carried forward. The line is cut into days, so that an error with very
    much feedback is spread over tasks; each day starts with the last answer
    of the days before it.
    """
    answers = answers_by_time(history).withColumn("day", F.to_date("time"))
    events = feedback.withColumns({"time": F.col("data_feedback"), "day": F.to_date("data_feedback")})

    ends = answers.groupBy("id_error", "day").agg(F.max_by("answer", "time").alias("answer"))
    days = events.where("id_error IS NOT NULL AND day IS NOT NULL").select("id_error", "day").distinct()
    days = days.join(ends, ["id_error", "day"], "full")
    before = Window.partitionBy("id_error").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select("id_error", "day", F.last("answer", ignorenulls=True).over(before).alias("answer"))

    # At equal times the answer comes first, as it was served from then on.
    line = starts.withColumn("turn", F.lit(0)).unionByName(answers.withColumn("turn", F.lit(1)), allowMissingColumns=True)
    line = line.unionByName(events.withColumn("turn", F.lit(2)), allowMissingColumns=True)
    so_far = Window.partitionBy("id_error", "day").orderBy(F.asc_nulls_first("time"), "turn")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = line.withColumn("answer", F.last("answer", ignorenulls=True).over(so_far))
    return carried.where("turn = 2").select(*feedback.columns, "answer")


def usefulness_by_answer_source(feedback: DataFrame, history: DataFrame) -> DataFrame:
    """Feedback per origin and confidence of the answer served at the time, and how much of it found the answer useful."""
    flags = feedback.select("id_error", "data_feedback", "flag_causa_raiz_util", "flag_correcao_util")
    judged = with_served_answer(flags, history)
    useful = F.col("flag_causa_raiz_util") & F.col("flag_correcao_util")
    rejected = ~F.col("flag_causa_raiz_util") | ~F.col("flag_correcao_util")
    found = judged.groupBy(*(F.col(f"answer.{name}").alias(name) for name in ANSWER)).agg(
        F.count(F.lit(1)).alias("feedbacks"), F.count_if(useful).alias("useful"), F.count_if(rejected).alias("rejected")
    )
    return found.withColumn("useful_share", F.col("useful") / F.col("feedbacks"))
