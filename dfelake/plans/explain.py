"""Explain jobs: generate the run's answers, load them into history, refine from feedback.

Inputs are DataFrames (catalogue, knowledge base, refined snapshots,
feedback) and an injected model factory; outputs go under ``out_root``:

    <out_root>/answers/CSV_output_<yyyy-MM-dd>.csv   the run's answer file
    <out_root>/refined/base_refinada_<yyyyMMdd>.csv  the refined snapshot
    <out_root>/generation, <out_root>/refinement      prompts and the model's replies to them
    <out_root>/history                                the answer history table

Refinements written by one cycle are served by the next one: generation
reads the latest refined snapshot before the refinement of the same cycle.
``out_root`` belongs to one run; a stopped run started again there asks the
model only what it has not answered yet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake.functions.columns import fingerprint
from dfelake.operators import answers as A
from dfelake.operators import feedback as FB
from dfelake.operators.model import Model, ask_model
from dfelake.steps import once, replies_once
from dfelake.sources import snapshots as S

#: Prompts that one task asks before its replies are stored.
PROMPTS_A_TASK = 25


@dataclass
class ExplainInputs:
    catalog: DataFrame
    knowledge: DataFrame
    snapshots: DataFrame
    feedback: DataFrame


def example_texts(curated: DataFrame, refined: DataFrame) -> dict[str, str]:
    """The three example blocks, computed once per run (at most 30 + 10 + 10 rows)."""
    return A.examples_blocks(A.few_shot_context(curated, refined)).first().asDict()


def _replies(
    spark: SparkSession, prompts: DataFrame, key: str, model_factory: Callable[[], Model], concurrency: int, path: str
) -> DataFrame:
    """Stored replies to all prompts. Started again after a stop, only prompts without one are asked."""
    stored = once(spark, f"{path}/prompts", lambda: prompts)

    def ask(rows: DataFrame) -> DataFrame:
        return ask_model(rows, key, model_factory, concurrency)

    return replies_once(stored, key, ask, f"{path}/replies", concurrency * PROMPTS_A_TASK)


def _sources(inputs: ExplainInputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Curated answers, refined answers, and the answer tiers made from them and the feedback."""
    A.require_rows(inputs.catalog, "error catalogue")
    curated = A.scan_knowledge(inputs.knowledge, inputs.catalog)
    A.require_rows(curated, "knowledge base")
    refined = A.scan_latest_snapshot(inputs.snapshots)
    tiers = A.answer_tiers(FB.consolidated_answers(inputs.feedback), A.last_answer_per_error(curated, refined))
    return curated, refined, tiers


def infer_answers(
    spark: SparkSession, inputs: ExplainInputs, model_factory: Callable[[], Model], out_root: str, concurrency: int = 8
) -> DataFrame:
    """The model's cause, fix and confidence for every catalogue error that no source answers.

    A call that failed, or a reply that cannot be read, gives a row marked as failed.
    """
    curated, refined, tiers = _sources(inputs)
    missing = A.unanswered_errors(inputs.catalog, tiers)
    texts = example_texts(curated, refined)
    prompt = A.generation_prompt(F.lit(texts["generation_base"]), F.lit(texts["generation_refined"]))
    prompts = missing.select("id_error", prompt.alias("prompt")).dropDuplicates(["id_error"])
    replies = _replies(spark, prompts, "id_error", model_factory, concurrency, f"{out_root}/generation")
    parsed = A.parse_generation_reply(replies.withColumn("reply_id", F.col("id_error")))
    return missing.join(parsed.drop("reply_id"), "id_error", "left").select(
        "id_error", "description", "id_regra",
        F.coalesce("causa_raiz", F.lit(A.GENERATION_FAILED_TEXT)).alias("causa_raiz"),
        F.coalesce("correcao", F.lit(A.GENERATION_FAILED_TEXT)).alias("correcao"),
        F.coalesce("origem", F.lit(A.ORIGIN_FAILED)).alias("origem"),
        F.coalesce("confianca", F.lit(A.ORIGIN_FAILED)).alias("confianca"),
    )


def generate_answers(
    spark: SparkSession,
    inputs: ExplainInputs,
    model_factory: Callable[[], Model],
    run_time: dt.datetime,
    out_root: str,
    concurrency: int = 8,
) -> DataFrame:
    """Answer every catalogue error; the model only answers what no source has."""
    answered = A.resolve_answers(inputs.catalog, _sources(inputs)[2])
    inferred = infer_answers(spark, inputs, model_factory, out_root, concurrency)
    rows = A.stamp_run(answered.unionByName(inferred), run_time).withColumn(
        "hash_resposta", fingerprint(F.col("causa_raiz"), F.col("correcao"))
    )
    S.write_answer_file(rows.select(*A.ANSWER_COLUMNS), f"{out_root}/answers", run_time.date())
    return S.read_answer_file(spark, f"{out_root}/answers", run_time.date())


def refine_answers(
    spark: SparkSession,
    inputs: ExplainInputs,
    model_factory: Callable[[], Model],
    run_date: dt.date,
    out_root: str,
    concurrency: int = 8,
) -> DataFrame:
    """Each rejected answer as the model rewrites it with the user's suggestions, newest feedback first.

    Fields that the user did not reject stay as they were.
    """
    curated = A.scan_knowledge(inputs.knowledge, inputs.catalog)
    refined = A.scan_latest_snapshot(inputs.snapshots)
    texts = example_texts(curated, refined)
    todo = FB.feedback_recency(FB.feedback_to_refine(inputs.feedback)).withColumnRenamed("rank", "line_no")
    prompt = A.refinement_prompt(F.lit(texts["refinement_base"]))
    # The feedback is stored with its number, which a second start must not deal out anew.
    todo = once(spark, f"{out_root}/refinement/feedback", lambda: todo.withColumn("prompt", prompt))
    replies = _replies(spark, todo.select("line_no", "prompt"), "line_no", model_factory, concurrency, f"{out_root}/refinement")
    with_feedback = replies.join(todo.drop("prompt"), "line_no")
    merged = A.parse_refinement_reply(
        with_feedback.select(
            F.col("line_no").alias("reply_id"), "id_feedback", "reply", "failure",
            F.lit(f"{run_date} 00:00:00").cast("timestamp_ntz").alias("replied_at"),
        ),
        with_feedback.select(*FB.FEEDBACK_COLUMNS),
    )
    return merged.withColumnRenamed("reply_id", "line_no").select(*A.SNAPSHOT_COLUMNS)


def refine_feedback_answers(
    spark: SparkSession,
    inputs: ExplainInputs,
    model_factory: Callable[[], Model],
    run_date: dt.date,
    out_root: str,
    concurrency: int = 8,
) -> DataFrame | None:
    """Rewrite rejected answers with the users' suggestions; write the dated snapshot.

    Returns the snapshot rows, or None when there was nothing to refine (the
    previous snapshot then stays in force).
    """
    rows = refine_answers(spark, inputs, model_factory, run_date, out_root, concurrency)
    folder = S.write_refined_snapshot(rows, f"{out_root}/refined", run_date)
    return None if folder is None else S.read_refined_snapshot(spark, folder)


def answer_cycle(
    spark: SparkSession,
    inputs: ExplainInputs,
    model_factory: Callable[[], Model],
    run_time: dt.datetime,
    out_root: str,
    concurrency: int = 8,
) -> dict:
    """Generate, append to history, then refine for the next run."""
    answers = generate_answers(spark, inputs, model_factory, run_time, out_root, concurrency)
    loaded = S.append_history(spark, answers, f"{out_root}/history")
    snapshot = refine_feedback_answers(spark, inputs, model_factory, run_time.date(), out_root, concurrency)
    return {"answers": answers, "history_rows_loaded": loaded, "refined": snapshot}
