"""User feedback on served answers: what to refine and what is settled.

Feedback rows rate the cause and the fix of an answer (TRUE / FALSE / NULL)
and may suggest replacements. Repeated exports of one feedback stay repeated,
as the source table holds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dfelake.functions.ordering import global_position

FEEDBACK_COLUMNS = [
    "id_feedback", "id_error", "inconsistencia", "causa_raiz_gerada", "correcao_gerada",
    "flag_causa_raiz_util", "flag_correcao_util", "sugestao_causa_raiz", "sugestao_correcao",
    "usuario", "data_feedback",
]
CONSOLIDATION_THRESHOLD = 10


def _suggests(flag: str, suggestion: str) -> Column:
    """The flag is FALSE (NULL never counts) and the suggestion is neither NULL nor ''."""
    return F.coalesce(
        (F.col(flag) == F.lit(False)) & F.col(suggestion).isNotNull() & (F.col(suggestion) != ""),
        F.lit(False),
    )


def cause_suggested() -> Column:
    return _suggests("flag_causa_raiz_util", "sugestao_causa_raiz")


def fix_suggested() -> Column:
    return _suggests("flag_correcao_util", "sugestao_correcao")


def fully_useful() -> Column:
    return F.coalesce(F.col("flag_causa_raiz_util") & F.col("flag_correcao_util"), F.lit(False))


def any_rejected() -> Column:
    return F.coalesce(
        (F.col("flag_causa_raiz_util") == F.lit(False)) | (F.col("flag_correcao_util") == F.lit(False)),
        F.lit(False),
    )


def actionable_feedback(feedback: DataFrame) -> DataFrame:
    return feedback.filter(cause_suggested() | fix_suggested()).select(*FEEDBACK_COLUMNS)


def consolidated_errors(feedback: DataFrame, threshold: int = CONSOLIDATION_THRESHOLD) -> DataFrame:
    """Errors whose fully useful feedback count reaches the threshold.

    Partial counts are combined map-side, so the hot error costs one row per
    task before the shuffle.
    """
    counted = (
        feedback.filter(F.col("id_error").isNotNull())
        .groupBy("id_error")
        .agg(F.count_if(fully_useful()).alias("positives"))
    )
    return counted.filter(F.col("positives") >= threshold)


def consolidated_answers(feedback: DataFrame, threshold: int = CONSOLIDATION_THRESHOLD) -> DataFrame:
    """Answer wordings (error, text shown, cause, fix) with enough fully useful feedback."""
    grouped = feedback.groupBy("id_error", "inconsistencia", "causa_raiz_gerada", "correcao_gerada").agg(
        F.count_if(fully_useful()).alias("positives"),
        F.count(F.lit(1)).alias("total"),
    )
    return grouped.filter(F.col("positives") >= threshold).select(
        "id_error",
        F.col("inconsistencia").alias("description"),
        F.col("causa_raiz_gerada").alias("causa_raiz"),
        F.col("correcao_gerada").alias("correcao"),
        "positives",
        "total",
    )


def feedback_to_refine(feedback: DataFrame, threshold: int = CONSOLIDATION_THRESHOLD) -> DataFrame:
    """Actionable rows whose error is not consolidated; NULL errors stay."""
    settled = consolidated_errors(feedback, threshold).select("id_error")
    return actionable_feedback(feedback).join(settled, "id_error", "left_anti").select(*FEEDBACK_COLUMNS)


def feedback_recency(to_refine: DataFrame) -> DataFrame:
    """Rank rows newest first (NULL times last), then by id_feedback."""
    order = [F.col("data_feedback").desc_nulls_last(), F.col("id_feedback").asc()]
    return global_position(to_refine, order, name="rank")


def feedback_stats(to_refine: DataFrame) -> DataFrame:
    return to_refine.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(cause_suggested()).alias("cause_suggestions"),
        F.count_if(fix_suggested()).alias("fix_suggestions"),
        F.count_distinct("id_error").alias("distinct_errors"),
    )


def daily_feedback_usefulness(feedback: DataFrame) -> DataFrame:
    dated = feedback.filter(F.col("data_feedback").isNotNull())
    return dated.groupBy("id_error", F.to_date("data_feedback").alias("day")).agg(
        F.count(F.lit(1)).alias("feedbacks"),
        F.count_if(fully_useful()).alias("useful"),
        F.count_if(any_rejected()).alias("rejected"),
        F.count_if(~fully_useful() & ~any_rejected()).alias("unrated"),
    )


def user_feedback_activity(feedback: DataFrame) -> DataFrame:
    return feedback.groupBy("usuario").agg(
        F.count(F.lit(1)).alias("feedbacks"),
        F.count_if(any_rejected()).alias("rejections"),
        F.count_if(cause_suggested() | fix_suggested()).alias("actionable"),
        F.count_distinct("id_error").alias("errors"),
        F.min("data_feedback").alias("first_feedback"),
        F.max("data_feedback").alias("last_feedback"),
    )


def error_feedback_coverage(
    catalog: DataFrame, feedback: DataFrame, resolved: DataFrame, threshold: int = CONSOLIDATION_THRESHOLD
) -> DataFrame:
    """Per catalogue error: feedback volume, usefulness, open suggestions, answer source."""
    per_error = feedback.filter(F.col("id_error").isNotNull()).groupBy("id_error").agg(
        F.count(F.lit(1)).alias("feedbacks"),
        F.count_if(fully_useful()).alias("useful"),
        F.count_if(cause_suggested() | fix_suggested()).alias("actionable"),
    )
    errors = catalog.select("id_error").distinct()
    out = (
        errors.join(per_error, "id_error", "left")
        .join(resolved.select("id_error", F.col("origem").alias("source")), "id_error", "left")
    )
    return out.select(
        "id_error",
        F.coalesce("feedbacks", F.lit(0)).cast("bigint").alias("feedbacks"),
        F.coalesce("useful", F.lit(0)).cast("bigint").alias("useful"),
        F.coalesce("actionable", F.lit(0)).cast("bigint").alias("actionable"),
        F.coalesce(F.col("useful") >= threshold, F.lit(False)).alias("consolidated"),
        "source",
    )
