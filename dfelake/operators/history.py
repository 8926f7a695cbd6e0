"""The answer history: every run's served answers, appended once per version.

A run is identified by ``versao`` (``vyyyyMMdd_HHmmss`` of its clock
reading). Loading is idempotent per version; the current-answer table is a
merge keyed by ``id_error`` in run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dfelake.functions.columns import fingerprint
from dfelake.operators.answers import ANSWER_COLUMNS


def loaded_runs(history: DataFrame) -> DataFrame:
    """The rows a sequence of loads keeps: each versao once, exact repeats once."""
    return history.select(*ANSWER_COLUMNS, *added_columns(history)).distinct()


def added_columns(rows: DataFrame) -> list[str]:
    """Columns that a run brings beyond the known ones."""
    return [c for c in rows.columns if c not in ANSWER_COLUMNS and c != "run_day"]


def new_runs(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows of versions not loaded yet."""
    rows = loaded_runs(incoming)
    if existing is None:
        return rows
    return rows.join(existing.select("versao").distinct(), "versao", "left_anti").select(rows.columns)


def for_history_write(rows: DataFrame) -> DataFrame:
    """Typed, with the day partition of data_execucao, clustered by id_error and id_regra."""
    typed = rows.select(
        *[
            F.to_date("data_geracao").alias(c) if c == "data_geracao"
            else F.col(c).cast("timestamp_ntz").alias(c) if c == "data_execucao"
            else F.col(c)
            for c in [*ANSWER_COLUMNS, *added_columns(rows)]
        ]
    ).withColumn("run_day", F.to_date("data_execucao"))
    return typed.repartition("run_day").sortWithinPartitions("run_day", "id_error", "id_regra")


def duplicate_history_loads(history: DataFrame) -> DataFrame:
    rows = history.groupBy("versao").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = loaded_runs(history).groupBy("versao").agg(F.count(F.lit(1)).alias("distinct_rows"))
    both = rows.join(distinct_rows, "versao")
    return both.filter(F.col("rows") > F.col("distinct_rows")).select(
        "versao", "rows", "distinct_rows", F.floor(F.col("rows") / F.col("distinct_rows")).cast("bigint").alias("copies")
    )


def answer_stats(history: DataFrame) -> DataFrame:
    return loaded_runs(history).groupBy("versao", "origem").agg(
        F.count(F.lit(1)).alias("answers"), F.count_distinct("id_error").alias("errors")
    )


def latest_answers(history: DataFrame) -> DataFrame:
    """One row per id_error: its latest run's row (then smallest hash, then cause).

    Used as the merge rule of the current-answer table: the result does not
    depend on the order runs are merged in, and merging a run again changes
    nothing.
    """
    order = Window.partitionBy("id_error").orderBy(
        F.col("data_execucao").desc(), F.col("versao").desc(),
        F.col("hash_resposta").asc_nulls_first(), F.col("causa_raiz").asc_nulls_first(),
    )
    ranked = loaded_runs(history).withColumn("_r", F.row_number().over(order))
    return ranked.filter(F.col("_r") == 1).drop("_r")


def merge_current(current: DataFrame | None, run: DataFrame) -> DataFrame:
    """Upsert a run into the current-answer table keyed by id_error."""
    merged = run.select(*ANSWER_COLUMNS) if current is None else current.select(*ANSWER_COLUMNS).unionByName(
        run.select(*ANSWER_COLUMNS)
    )
    return latest_answers(merged)


def answer_changes(history: DataFrame) -> DataFrame:
    """Runs in which an error's served answer changed from its previous run."""
    rows = loaded_runs(history)
    per_run = rows.groupBy("id_error", "versao").agg(
        F.min("data_execucao").alias("data_execucao"),
        # Smallest fingerprint stands; among its rows the smallest stated origin.
        F.min(
            F.struct(
                fingerprint(F.col("causa_raiz"), F.col("correcao")).alias("fp"),
                F.col("origem").isNull().alias("no_origin"),
                "origem",
            )
        ).alias("m"),
    )
    order = Window.partitionBy("id_error").orderBy("data_execucao", "versao")
    with_prev = per_run.select(
        "id_error",
        "versao",
        F.col("m.fp").alias("fp"),
        F.col("m.origem").alias("origem"),
        F.lag("versao").over(order).alias("previous_versao"),
        F.lag(F.col("m.fp")).over(order).alias("previous_fp"),
        F.lag(F.col("m.origem")).over(order).alias("previous_origem"),
    )
    changed = with_prev.filter(F.col("previous_versao").isNotNull() & (F.col("fp") != F.col("previous_fp")))
    return changed.select("id_error", "versao", "previous_versao", "origem", "previous_origem")


def knowledge_base_conflicts(curated: DataFrame) -> DataFrame:
    """Errors curated more than once, with a missing text, or outside the catalogue."""
    per_error = curated.groupBy("id_error").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("causa_raiz", "correcao")).alias("distinct_answers"),
        F.max(F.struct("line_no", "causa_raiz", "correcao")).alias("served"),
        F.max(F.col("causa_raiz").isNull() | F.col("correcao").isNull()).alias("any_missing"),
        F.max("in_catalogue").alias("in_catalogue"),
    )
    flagged = per_error.filter((F.col("lines") > 1) | F.col("any_missing") | ~F.col("in_catalogue"))
    return flagged.select(
        "id_error",
        "lines",
        "distinct_answers",
        F.col("served.line_no").alias("served_line"),
        (F.col("served.causa_raiz").isNull() | F.col("served.correcao").isNull()).alias("missing_text"),
        "in_catalogue",
    )
