"""Answer and feedback queries over a folder of tables: each takes (spark, folder).

Tables: error_catalog, knowledge_base, refined_snapshots, answer_feedback,
answer_history, generation_replies, refinement_replies. Recorded model
replies stand in for the model where a query replays a run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dfelake import session
from dfelake.functions.columns import fingerprint
from dfelake.operators import answers as A
from dfelake.operators import feedback as FB
from dfelake.operators import history as H
from dfelake.operators import served, similar
from dfelake.sources import snapshots as S
from dfelake.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def curated(spark: SparkSession, folder: str) -> DataFrame:
    return A.scan_knowledge(_t(spark, folder, "knowledge_base"), _t(spark, folder, "error_catalog"))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return A.scan_latest_snapshot(_t(spark, folder, "refined_snapshots"))


def tiers(spark: SparkSession, folder: str) -> DataFrame:
    fb = _t(spark, folder, "answer_feedback")
    last = A.last_answer_per_error(curated(spark, folder), latest_snapshot(spark, folder))
    return A.answer_tiers(FB.consolidated_answers(fb), last)


# ------------------------------------------------------------ feedback


def actionable_feedback(spark: SparkSession, folder: str) -> DataFrame:
    return FB.actionable_feedback(_t(spark, folder, "answer_feedback"))


def consolidated_errors(spark: SparkSession, folder: str) -> DataFrame:
    return FB.consolidated_errors(_t(spark, folder, "answer_feedback"))


def consolidated_answers(spark: SparkSession, folder: str) -> DataFrame:
    return FB.consolidated_answers(_t(spark, folder, "answer_feedback"))


def feedback_to_refine(spark: SparkSession, folder: str) -> DataFrame:
    return FB.feedback_to_refine(_t(spark, folder, "answer_feedback"))


def feedback_recency(spark: SparkSession, folder: str) -> DataFrame:
    ranked = FB.feedback_recency(feedback_to_refine(spark, folder))
    return ranked.select("rank", "id_feedback", "id_error", "data_feedback")


def feedback_stats(spark: SparkSession, folder: str) -> DataFrame:
    return FB.feedback_stats(feedback_to_refine(spark, folder))


def daily_feedback_usefulness(spark: SparkSession, folder: str) -> DataFrame:
    return FB.daily_feedback_usefulness(_t(spark, folder, "answer_feedback"))


def user_feedback_activity(spark: SparkSession, folder: str) -> DataFrame:
    return FB.user_feedback_activity(_t(spark, folder, "answer_feedback"))


def error_feedback_coverage(spark: SparkSession, folder: str) -> DataFrame:
    catalog = _t(spark, folder, "error_catalog")
    resolved = A.resolve_answers(catalog, tiers(spark, folder))
    return FB.error_feedback_coverage(catalog, _t(spark, folder, "answer_feedback"), resolved)


# ------------------------------------------------------------ sources and tiers


def _require_knowledge(spark: SparkSession, folder: str) -> None:
    """Generation must not run without a catalogue or a curated base."""
    A.require_rows(_t(spark, folder, "error_catalog"), "error catalogue")
    A.require_rows(_t(spark, folder, "knowledge_base"), "knowledge base")


def scan_knowledge(spark: SparkSession, folder: str) -> DataFrame:
    _require_knowledge(spark, folder)
    return curated(spark, folder)


def scan_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return latest_snapshot(spark, folder)


def last_answer_per_error(spark: SparkSession, folder: str) -> DataFrame:
    return A.last_answer_per_error(curated(spark, folder), latest_snapshot(spark, folder))


def resolve_answers(spark: SparkSession, folder: str) -> DataFrame:
    return A.resolve_answers(_t(spark, folder, "error_catalog"), tiers(spark, folder))


def unanswered_errors(spark: SparkSession, folder: str) -> DataFrame:
    return A.unanswered_errors(_t(spark, folder, "error_catalog"), tiers(spark, folder))


def similar_curated_errors(spark: SparkSession, folder: str) -> DataFrame:
    """For each error that only the model can answer, the three curated errors most like it."""
    root = session.run_folder(spark, "similar_errors")
    return similar.similar_errors(unanswered_errors(spark, folder), similar.curated_errors(curated(spark, folder)), root)


def usefulness_by_answer_source(spark: SparkSession, folder: str) -> DataFrame:
    """How useful users found answers, by the origin and confidence of the answer served at the time."""
    return served.usefulness_by_answer_source(_t(spark, folder, "answer_feedback"), _t(spark, folder, "answer_history"))


def knowledge_base_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return H.knowledge_base_conflicts(curated(spark, folder))


def few_shot_context(spark: SparkSession, folder: str) -> DataFrame:
    ctx = A.few_shot_context(curated(spark, folder), latest_snapshot(spark, folder))
    return ctx.select("context", "rank", "line_no", "id_error")


# ------------------------------------------------------------ replies and prompts


def parse_generation_reply(spark: SparkSession, folder: str) -> DataFrame:
    return A.parse_generation_reply(_t(spark, folder, "generation_replies"))


def parse_refinement_reply(spark: SparkSession, folder: str) -> DataFrame:
    return A.parse_refinement_reply(_t(spark, folder, "refinement_replies"), _t(spark, folder, "answer_feedback"))


def example_blocks(spark: SparkSession, folder: str) -> dict[str, str]:
    """The three numbered example texts, computed once per run.

    Each holds at most 30 or 10 examples, so the run reads them once and
    every prompt embeds them as constants.
    """
    ctx = A.few_shot_context(curated(spark, folder), latest_snapshot(spark, folder))
    row = A.examples_blocks(ctx).first()
    return row.asDict()


def generation_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt per catalogue error that no source answers."""
    blocks = example_blocks(spark, folder)
    missing = unanswered_errors(spark, folder)
    prompt = A.generation_prompt(F.lit(blocks["generation_base"]), F.lit(blocks["generation_refined"]))
    return missing.select("id_error", prompt.alias("prompt"))


def refinement_prompt(spark: SparkSession, folder: str) -> DataFrame:
    """Prompt per feedback row to refine."""
    blocks = example_blocks(spark, folder)
    todo = feedback_to_refine(spark, folder)
    prompt = A.refinement_prompt(F.lit(blocks["refinement_base"]))
    return todo.select("id_feedback", "id_error", prompt.alias("prompt"))


# ------------------------------------------------------------ runs and history


def stamp_run(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    stamped = A.stamp_run(_t(spark, folder, "error_catalog"), run_time or _now())
    return stamped.select("id_error", "data_geracao", "data_execucao", "versao")


def answer_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return A.answer_fingerprints(_t(spark, folder, "answer_history"))


def answer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return H.answer_stats(_t(spark, folder, "answer_history"))


def duplicate_history_loads(spark: SparkSession, folder: str) -> DataFrame:
    return H.duplicate_history_loads(_t(spark, folder, "answer_history"))


def answer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return H.answer_changes(_t(spark, folder, "answer_history"))


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load every run of answer_history into a new history table, then load them again."""
    table = session.run_folder(spark, "answer_history") + "/history"
    runs = _t(spark, folder, "answer_history")
    S.append_history(spark, runs, table)
    S.append_history(spark, runs, table)
    return S.read_history(spark, table).select(*A.ANSWER_COLUMNS)


def current_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all runs into the current-answer table, then merge the oldest run again."""
    table_root = session.run_folder(spark, "current_answers")
    history = _t(spark, folder, "answer_history")
    first = H.merge_current(None, history)
    first.write.mode("overwrite").parquet(f"{table_root}/v1")
    current = spark.read.parquet(f"{table_root}/v1")
    oldest = history.join(
        history.agg(F.min(F.struct("data_execucao", "versao")).alias("m")).select(F.col("m.versao").alias("versao")),
        "versao",
        "left_semi",
    )
    again = H.merge_current(current, oldest)
    again.write.mode("overwrite").parquet(f"{table_root}/v2")
    return spark.read.parquet(f"{table_root}/v2").select(*A.ANSWER_COLUMNS)


def snapshot_roundtrip(spark: SparkSession, folder: str, versao: str | None = None) -> DataFrame:
    """Write one run as that day's answer file (twice) and read it back by date."""
    history = _t(spark, folder, "answer_history")
    if versao is None:
        versao = history.agg(F.max("versao")).first()[0]
    run = history.filter(F.col("versao") == versao)
    day = run.agg(F.min("data_geracao")).first()[0]
    root = session.run_folder(spark, "answer_files")
    S.write_answer_file(run, root, day)
    S.write_answer_file(run, root, day)
    return S.read_answer_file(spark, root, day)


def replay_answer_snapshot(spark: SparkSession, folder: str, run_time: dt.datetime | None = None) -> DataFrame:
    """One generation run with recorded replies standing in for the model."""
    _require_knowledge(spark, folder)
    run_time = run_time or _now()
    catalog = _t(spark, folder, "error_catalog")
    all_tiers = tiers(spark, folder)
    answered = A.resolve_answers(catalog, all_tiers)
    missing = A.unanswered_errors(catalog, all_tiers)
    parsed = A.parse_generation_reply(_t(spark, folder, "generation_replies"))
    replies = _t(spark, folder, "generation_replies").select("reply_id", "replied_at")
    latest = (
        parsed.join(replies, "reply_id")
        .groupBy("id_error")
        .agg(F.max(F.struct("replied_at", "reply_id", "causa_raiz", "correcao", "origem", "confianca")).alias("r"))
    )
    inferred = missing.join(latest, "id_error", "left").select(
        "id_error", "description", "id_regra",
        F.coalesce(F.col("r.causa_raiz"), F.lit(A.GENERATION_FAILED_TEXT)).alias("causa_raiz"),
        F.coalesce(F.col("r.correcao"), F.lit(A.GENERATION_FAILED_TEXT)).alias("correcao"),
        F.coalesce(F.col("r.origem"), F.lit(A.ORIGIN_FAILED)).alias("origem"),
        F.coalesce(F.col("r.confianca"), F.lit(A.ORIGIN_FAILED)).alias("confianca"),
    )
    rows = answered.unionByName(inferred)
    rows = A.stamp_run(rows, run_time).withColumn(
        "hash_resposta", fingerprint(F.col("causa_raiz"), F.col("correcao"))
    ).select(*A.ANSWER_COLUMNS)
    root = session.run_folder(spark, "answer_files")
    S.write_answer_file(rows, root, run_time.date())
    return S.read_answer_file(spark, root, run_time.date())


def refinement_rows(feedback: DataFrame, parsed: DataFrame) -> DataFrame:
    """Ranked feedback to refine, each with its latest parsed reply (or the shown answer)."""
    ranked = FB.feedback_recency(FB.feedback_to_refine(feedback))
    latest = parsed.groupBy("id_feedback").agg(
        F.max(F.struct("data_refinamento", "reply_id", "causa_raiz", "correcao", "origem")).alias("r")
    )
    joined = ranked.join(latest, "id_feedback", "left")
    return joined.select(
        F.col("rank").alias("line_no"),
        "id_error",
        F.col("inconsistencia").alias("description"),
        F.when(F.col("r").isNull(), F.col("causa_raiz_gerada")).otherwise(F.col("r.causa_raiz")).alias("causa_raiz"),
        F.when(F.col("r").isNull(), F.col("correcao_gerada")).otherwise(F.col("r.correcao")).alias("correcao"),
        F.coalesce(F.col("r.origem"), F.lit(A.ORIGIN_REFINE_FAILED)).alias("origem"),
        F.col("usuario").alias("usuario_feedback"),
        F.col("r.data_refinamento").alias("data_refinamento"),
    )


def replay_refinement_snapshot(spark: SparkSession, folder: str, run_date: dt.date | None = None) -> DataFrame:
    feedback = _t(spark, folder, "answer_feedback")
    parsed = A.parse_refinement_reply(_t(spark, folder, "refinement_replies"), feedback)
    rows = refinement_rows(feedback, parsed)
    root = session.run_folder(spark, "refined_snapshots")
    written = S.write_refined_snapshot(rows, root, run_date or dt.date.today())
    if written is None:
        return spark.createDataFrame([], S.SNAPSHOT_SCHEMA)
    return S.read_refined_snapshot(spark, written)


# SQL stating each query's expected result (DuckDB, tables registered as views under their names).

_USEFUL = "coalesce(flag_causa_raiz_util AND flag_correcao_util, false)"
_REJECTED = "coalesce(flag_causa_raiz_util = false OR flag_correcao_util = false, false)"
_CAUSE_SUGGESTED = "(flag_causa_raiz_util = false AND sugestao_causa_raiz IS NOT NULL AND sugestao_causa_raiz <> '')"
_FIX_SUGGESTED = "(flag_correcao_util = false AND sugestao_correcao IS NOT NULL AND sugestao_correcao <> '')"
_FEEDBACK_COLUMNS = (
    "id_feedback, id_error, inconsistencia, causa_raiz_gerada, correcao_gerada, flag_causa_raiz_util, "
    "flag_correcao_util, sugestao_causa_raiz, sugestao_correcao, usuario, data_feedback"
)

ACTIONABLE_FEEDBACK_SQL = f"""
SELECT {_FEEDBACK_COLUMNS} FROM answer_feedback
WHERE coalesce({_CAUSE_SUGGESTED}, false) OR coalesce({_FIX_SUGGESTED}, false)
"""

CONSOLIDATED_ERRORS_SQL = f"""
SELECT id_error, count(*) FILTER (WHERE {_USEFUL}) AS positives
FROM answer_feedback WHERE id_error IS NOT NULL
GROUP BY id_error HAVING count(*) FILTER (WHERE {_USEFUL}) >= 10
"""

CONSOLIDATED_ANSWERS_SQL = f"""
SELECT id_error, inconsistencia AS description, causa_raiz_gerada AS causa_raiz, correcao_gerada AS correcao,
       count(*) FILTER (WHERE {_USEFUL}) AS positives, count(*) AS total
FROM answer_feedback
GROUP BY id_error, inconsistencia, causa_raiz_gerada, correcao_gerada
HAVING count(*) FILTER (WHERE {_USEFUL}) >= 10
"""

FEEDBACK_TO_REFINE_SQL = f"""
SELECT a.* FROM ({ACTIONABLE_FEEDBACK_SQL}) a
WHERE NOT EXISTS (SELECT 1 FROM ({CONSOLIDATED_ERRORS_SQL}) c WHERE c.id_error = a.id_error)
"""

FEEDBACK_RECENCY_SQL = f"""
SELECT row_number() OVER (ORDER BY data_feedback DESC NULLS LAST, id_feedback ASC) AS rank,
       id_feedback, id_error, data_feedback
FROM ({FEEDBACK_TO_REFINE_SQL})
"""

FEEDBACK_STATS_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE coalesce({_CAUSE_SUGGESTED}, false)) AS cause_suggestions,
       count(*) FILTER (WHERE coalesce({_FIX_SUGGESTED}, false)) AS fix_suggestions,
       count(DISTINCT id_error) AS distinct_errors
FROM ({FEEDBACK_TO_REFINE_SQL})
"""

DAILY_FEEDBACK_USEFULNESS_SQL = f"""
SELECT id_error, CAST(data_feedback AS DATE) AS day, count(*) AS feedbacks,
       count(*) FILTER (WHERE {_USEFUL}) AS useful,
       count(*) FILTER (WHERE {_REJECTED}) AS rejected,
       count(*) FILTER (WHERE NOT {_USEFUL} AND NOT {_REJECTED}) AS unrated
FROM answer_feedback WHERE data_feedback IS NOT NULL
GROUP BY 1, 2
"""

USER_FEEDBACK_ACTIVITY_SQL = f"""
SELECT usuario, count(*) AS feedbacks,
       count(*) FILTER (WHERE {_REJECTED}) AS rejections,
       count(*) FILTER (WHERE coalesce({_CAUSE_SUGGESTED}, false) OR coalesce({_FIX_SUGGESTED}, false)) AS actionable,
       count(DISTINCT id_error) AS errors,
       min(data_feedback) AS first_feedback, max(data_feedback) AS last_feedback
FROM answer_feedback GROUP BY usuario
"""

SCAN_KNOWLEDGE_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS pos, line_no, id_error, description, id_regra,
       CASE WHEN causa_raiz IS NULL OR causa_raiz IN ('', 'N/A') THEN NULL ELSE causa_raiz END AS causa_raiz,
       CASE WHEN correcao IS NULL OR correcao IN ('', 'N/A') THEN NULL ELSE correcao END AS correcao,
       EXISTS (SELECT 1 FROM error_catalog c WHERE c.id_error = k.id_error) AS in_catalogue
FROM knowledge_base k
"""

SCAN_LATEST_SNAPSHOT_SQL = """
WITH cand AS (
    SELECT * FROM refined_snapshots
    WHERE contains(snapshot_file, 'base_refinada_') AND ends_with(snapshot_file, '.csv')
), chosen AS (
    SELECT snapshot_file FROM cand ORDER BY file_created_at DESC, snapshot_file DESC LIMIT 1
)
SELECT line_no, id_error, description, causa_raiz, correcao, origem, usuario_feedback, data_refinamento
FROM cand WHERE snapshot_file = (SELECT snapshot_file FROM chosen)
"""

LAST_ANSWER_PER_ERROR_SQL = f"""
WITH tiers AS (
    SELECT 'MAPEADO' AS tier, id_error, line_no, causa_raiz, correcao FROM ({SCAN_KNOWLEDGE_SQL})
    UNION ALL
    SELECT 'REFINADO_FEEDBACK' AS tier, id_error, line_no, causa_raiz, correcao FROM ({SCAN_LATEST_SNAPSHOT_SQL})
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tier, id_error ORDER BY line_no DESC) AS r
    FROM tiers WHERE id_error IS NOT NULL
)
SELECT tier, id_error, line_no, causa_raiz, correcao FROM ranked WHERE r = 1
"""

KNOWLEDGE_BASE_CONFLICTS_SQL = f"""
WITH k AS ({SCAN_KNOWLEDGE_SQL}),
agg AS (
    SELECT id_error, count(*) AS lines,
           count(DISTINCT coalesce(causa_raiz, chr(0) || 'null') || chr(1) || coalesce(correcao, chr(0) || 'null'))
               AS distinct_answers,
           max(line_no) AS served_line,
           bool_or(causa_raiz IS NULL OR correcao IS NULL) AS any_missing,
           bool_or(in_catalogue) AS in_catalogue
    FROM k GROUP BY id_error
)
SELECT a.id_error, a.lines, a.distinct_answers, a.served_line,
       (s.causa_raiz IS NULL OR s.correcao IS NULL) AS missing_text, a.in_catalogue
FROM agg a JOIN k s ON s.line_no = a.served_line
WHERE a.lines > 1 OR a.any_missing OR NOT a.in_catalogue
"""

ANSWER_FINGERPRINT_SQL = """
SELECT versao, id_error, md5(coalesce(causa_raiz, '') || '|' || coalesce(correcao, '')) AS fingerprint,
       CASE WHEN hash_resposta IS NULL THEN NULL
            ELSE md5(coalesce(causa_raiz, '') || '|' || coalesce(correcao, '')) = hash_resposta END AS matches_stored
FROM answer_history
"""

APPEND_HISTORY_SQL = """
SELECT DISTINCT id_error, description, id_regra, causa_raiz, correcao, data_geracao, data_execucao, versao,
       origem, confianca, hash_resposta
FROM answer_history
"""

ANSWER_STATS_SQL = f"""
SELECT versao, origem, count(*) AS answers, count(DISTINCT id_error) AS errors
FROM ({APPEND_HISTORY_SQL}) GROUP BY versao, origem
"""

DUPLICATE_HISTORY_LOADS_SQL = f"""
WITH r AS (SELECT versao, count(*) AS rows FROM answer_history GROUP BY versao),
     d AS (SELECT versao, count(*) AS distinct_rows FROM ({APPEND_HISTORY_SQL}) GROUP BY versao)
SELECT r.versao, r.rows, d.distinct_rows, r.rows // d.distinct_rows AS copies
FROM r JOIN d USING (versao) WHERE r.rows > d.distinct_rows
"""

CURRENT_ANSWERS_SQL = f"""
SELECT id_error, description, id_regra, causa_raiz, correcao, data_geracao, data_execucao, versao, origem,
       confianca, hash_resposta
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id_error
        ORDER BY data_execucao DESC, versao DESC, hash_resposta ASC NULLS FIRST, causa_raiz ASC NULLS FIRST) AS r
    FROM ({APPEND_HISTORY_SQL})
) WHERE r = 1
"""

ANSWER_CHANGES_SQL = f"""
WITH h AS (
    SELECT id_error, versao, data_execucao, origem,
           md5(coalesce(causa_raiz, '') || '|' || coalesce(correcao, '')) AS fp
    FROM ({APPEND_HISTORY_SQL})
), run_fp AS (
    SELECT id_error, versao, min(data_execucao) AS data_execucao, min(fp) AS fp FROM h GROUP BY id_error, versao
), run AS (
    SELECT r.id_error, r.versao, r.data_execucao, r.fp,
           (SELECT min(h.origem) FROM h WHERE h.id_error = r.id_error AND h.versao = r.versao AND h.fp = r.fp)
               AS origem
    FROM run_fp r
), seq AS (
    SELECT *, lag(versao) OVER w AS previous_versao, lag(fp) OVER w AS previous_fp,
           lag(origem) OVER w AS previous_origem
    FROM run WINDOW w AS (PARTITION BY id_error ORDER BY data_execucao, versao)
)
SELECT id_error, versao, previous_versao, origem, previous_origem
FROM seq WHERE previous_versao IS NOT NULL AND fp <> previous_fp
"""

USEFULNESS_BY_ANSWER_SOURCE_SQL = """
WITH shown AS (SELECT row_number() OVER () AS n, * FROM answer_feedback),
     matched AS (
        SELECT s.n, h.origem, h.confianca,
               row_number() OVER (PARTITION BY s.n ORDER BY h.data_execucao DESC, h.versao DESC,
                                  h.origem NULLS FIRST, h.confianca NULLS FIRST) AS place
        FROM shown s JOIN answer_history h ON h.id_error = s.id_error AND h.data_execucao <= s.data_feedback
     )
SELECT m.origem, m.confianca, count(*) AS feedbacks,
       count(*) FILTER (WHERE flag_causa_raiz_util AND flag_correcao_util) AS useful,
       count(*) FILTER (WHERE NOT flag_causa_raiz_util OR NOT flag_correcao_util) AS rejected,
       count(*) FILTER (WHERE flag_causa_raiz_util AND flag_correcao_util) / count(*) AS useful_share
FROM shown s LEFT JOIN matched m ON m.n = s.n AND m.place = 1
GROUP BY m.origem, m.confianca
"""
