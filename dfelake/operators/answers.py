"""Root cause and fix per validation error: sources, tiers, replies, snapshots.

An error's served answer comes whole from the first source that has it:
consolidated feedback, the latest refined snapshot, the curated knowledge
base, and finally the language model. Nothing here mixes fields of two
sources.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dfelake.functions.columns import after_marker, cut_at, fingerprint, strip_ws
from dfelake.functions.ordering import global_position

ORIGIN_CONSOLIDATED = "CONSOLIDADO"
ORIGIN_REFINED = "REFINADO_FEEDBACK"
ORIGIN_REFINE_FAILED = "ERRO_REFINAMENTO"
ORIGIN_CURATED = "MAPEADO"
ORIGIN_INFERRED = "INFERIDO"
ORIGIN_FAILED = "ERRO"
GENERATION_FAILED_TEXT = "ERRO_GERACAO"

# Reply markers the prompts ask the model to use.
CAUSE_MARKER = "CAUSA_RAIZ:"
FIX_MARKER = "CORRECAO:"
CONFIDENCE_MARKER = "CONFIANCA:"
REFINED_CAUSE_MARKER = "CAUSA_RAIZ_REFINADA:"
REFINED_FIX_MARKER = "CORRECAO_REFINADA:"

SNAPSHOT_MARK = "base_refinada_"
SNAPSHOT_COLUMNS = [
    "line_no", "id_error", "description", "causa_raiz", "correcao", "origem",
    "usuario_feedback", "data_refinamento",
]
ANSWER_COLUMNS = [
    "id_error", "description", "id_regra", "causa_raiz", "correcao", "data_geracao",
    "data_execucao", "versao", "origem", "confianca", "hash_resposta",
]


# ------------------------------------------------------------ sources


def _curated_text(col: str) -> Column:
    """NULL for NULL, '' and the literal N/A; other text kept byte for byte."""
    return F.when(F.col(col).isNull() | F.col(col).isin("", "N/A"), F.lit(None).cast("string")).otherwise(
        F.col(col)
    )


def scan_knowledge(knowledge: DataFrame, catalog: DataFrame) -> DataFrame:
    """Knowledge base rows in file order, with catalogue membership."""
    known = catalog.select("id_error").distinct().withColumn("in_catalogue", F.lit(True))
    rows = knowledge.select(
        "line_no",
        "id_error",
        "description",
        "id_regra",
        _curated_text("causa_raiz").alias("causa_raiz"),
        _curated_text("correcao").alias("correcao"),
    ).join(known, "id_error", "left")
    rows = rows.withColumn("in_catalogue", F.coalesce("in_catalogue", F.lit(False)))
    positioned = global_position(rows, [F.col("line_no")], name="pos")
    return positioned.select(
        "pos", "line_no", "id_error", "description", "id_regra", "causa_raiz", "correcao", "in_catalogue"
    )


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise ValueError(f"{what} is empty: answer generation cannot run")


def scan_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the most recently created refinement snapshot file.

    Candidates contain ``base_refinada_`` and end in ``.csv``; the newest
    creation time wins, ties to the greatest name. The choice is one
    aggregate row, joined back with a broadcast.
    """
    name = F.col("snapshot_file")
    candidates = snapshots.filter(name.contains(SNAPSHOT_MARK) & name.endswith(".csv"))
    chosen = candidates.agg(
        F.max(F.struct("file_created_at", "snapshot_file")).alias("latest")
    ).select(F.col("latest.snapshot_file").alias("chosen_file"))
    rows = candidates.join(F.broadcast(chosen), name == F.col("chosen_file"))
    return rows.select(*SNAPSHOT_COLUMNS)


def last_answer_per_error(curated: DataFrame, refined: DataFrame) -> DataFrame:
    """Per tier and id_error, the row with the greatest line_no, taken whole."""

    def last(df: DataFrame, tier: str) -> DataFrame:
        best = (
            df.filter(F.col("id_error").isNotNull())
            .groupBy("id_error")
            .agg(F.max(F.struct("line_no", "causa_raiz", "correcao")).alias("w"))
        )
        return best.select(
            F.lit(tier).alias("tier"),
            "id_error",
            F.col("w.line_no").alias("line_no"),
            F.col("w.causa_raiz").alias("causa_raiz"),
            F.col("w.correcao").alias("correcao"),
        )

    return last(refined, ORIGIN_REFINED).unionByName(last(curated, ORIGIN_CURATED))


def best_consolidated_wording(consolidated: DataFrame) -> DataFrame:
    """Among several consolidated wordings of one error: most positives, then text (NULL first)."""
    ranked = consolidated.groupBy("id_error").agg(
        F.min(
            F.struct(
                (-F.col("positives")).alias("neg_positives"),
                F.col("description").isNotNull().alias("d_set"),
                "description",
                F.col("causa_raiz").isNotNull().alias("c_set"),
                "causa_raiz",
                F.col("correcao").isNotNull().alias("f_set"),
                "correcao",
            )
        ).alias("w")
    )
    return ranked.select("id_error", F.col("w.causa_raiz").alias("causa_raiz"), F.col("w.correcao").alias("correcao"))


def answer_tiers(consolidated: DataFrame, last_answers: DataFrame) -> DataFrame:
    """id_error, priority, causa_raiz, correcao, origem, confianca of every source."""
    tier1 = best_consolidated_wording(consolidated).select(
        "id_error", F.lit(1).alias("priority"), "causa_raiz", "correcao",
        F.lit(ORIGIN_CONSOLIDATED).alias("origem"), F.lit("MUITO_ALTA").alias("confianca"),
    )
    tier2 = last_answers.filter(F.col("tier") == ORIGIN_REFINED).select(
        "id_error", F.lit(2).alias("priority"), "causa_raiz", "correcao",
        F.lit(ORIGIN_REFINED).alias("origem"), F.lit("ALTA").alias("confianca"),
    )
    tier3 = last_answers.filter(F.col("tier") == ORIGIN_CURATED).select(
        "id_error", F.lit(3).alias("priority"), "causa_raiz", "correcao",
        F.lit(ORIGIN_CURATED).alias("origem"), F.lit("ALTA").alias("confianca"),
    )
    return tier1.unionByName(tier2).unionByName(tier3)


def resolve_answers(catalog: DataFrame, tiers: DataFrame) -> DataFrame:
    """Each catalogue row takes the whole answer of its first tier."""
    first = tiers.groupBy("id_error").agg(
        F.min(F.struct("priority", "causa_raiz", "correcao", "origem", "confianca")).alias("t")
    )
    return catalog.join(first, "id_error", "inner").select(
        "id_error", "description", "id_regra",
        F.col("t.causa_raiz").alias("causa_raiz"), F.col("t.correcao").alias("correcao"),
        F.col("t.origem").alias("origem"), F.col("t.confianca").alias("confianca"),
    )


def unanswered_errors(catalog: DataFrame, tiers: DataFrame) -> DataFrame:
    return catalog.join(tiers.select("id_error").distinct(), "id_error", "left_anti").select(
        "id_error", "description", "id_regra"
    )


# ------------------------------------------------------------ replies


def parse_generation_reply(replies: DataFrame) -> DataFrame:
    """Cause, fix and confidence out of model replies, or the failed-generation row."""
    t = strip_ws(F.col("reply"))
    cause = F.when(t.contains(CAUSE_MARKER), strip_ws(cut_at(after_marker(t, CAUSE_MARKER), FIX_MARKER)))
    fix = F.when(t.contains(FIX_MARKER), strip_ws(cut_at(after_marker(t, FIX_MARKER), CONFIDENCE_MARKER)))
    conf_text = after_marker(t, CONFIDENCE_MARKER)
    token = F.regexp_extract(F.coalesce(conf_text, F.lit("")), r"(?U)^\s*(\S+)", 1)
    has_conf = t.contains(CONFIDENCE_MARKER)
    failed = (
        F.col("reply").isNull()
        | F.col("failure").isNotNull()
        | F.coalesce(has_conf & (token == ""), F.lit(False))
    )
    return replies.select(
        "reply_id",
        "id_error",
        F.when(failed, GENERATION_FAILED_TEXT).otherwise(F.coalesce(cause, F.lit(""))).alias("causa_raiz"),
        F.when(failed, GENERATION_FAILED_TEXT).otherwise(F.coalesce(fix, F.lit(""))).alias("correcao"),
        F.when(failed, ORIGIN_FAILED).when(has_conf, token).otherwise(F.lit("BAIXA")).alias("confianca"),
        F.when(failed, ORIGIN_FAILED).otherwise(F.lit(ORIGIN_INFERRED)).alias("origem"),
    )


def parse_refinement_reply(replies: DataFrame, feedback: DataFrame) -> DataFrame:
    """Merge refinement replies with the answers they refine.

    A field is replaced only when the user rejected it (flag FALSE) and the
    reply gives non-empty text for it.
    """
    fb = feedback.dropDuplicates(["id_feedback"]).select(
        "id_feedback", "id_error", "inconsistencia", "causa_raiz_gerada", "correcao_gerada",
        "flag_causa_raiz_util", "flag_correcao_util", "usuario",
    )
    joined = replies.join(fb, "id_feedback", "inner")
    t = strip_ws(F.col("reply"))
    new_cause = strip_ws(cut_at(after_marker(t, REFINED_CAUSE_MARKER), REFINED_FIX_MARKER))
    new_fix = strip_ws(after_marker(t, REFINED_FIX_MARKER))
    failed = F.col("reply").isNull() | F.col("failure").isNotNull()
    take_cause = ~failed & F.coalesce(
        (new_cause != "") & (F.col("flag_causa_raiz_util") == F.lit(False)), F.lit(False)
    )
    take_fix = ~failed & F.coalesce((new_fix != "") & (F.col("flag_correcao_util") == F.lit(False)), F.lit(False))
    return joined.select(
        "reply_id",
        "id_feedback",
        "id_error",
        F.col("inconsistencia").alias("description"),
        F.when(take_cause, new_cause).otherwise(F.col("causa_raiz_gerada")).alias("causa_raiz"),
        F.when(take_fix, new_fix).otherwise(F.col("correcao_gerada")).alias("correcao"),
        F.when(failed, ORIGIN_REFINE_FAILED).otherwise(F.lit(ORIGIN_REFINED)).alias("origem"),
        F.col("usuario").alias("usuario_feedback"),
        F.col("replied_at").alias("data_refinamento"),
    )


# ------------------------------------------------------------ run stamps


def version_label(run_time: dt.datetime) -> str:
    return "v" + run_time.strftime("%Y%m%d_%H%M%S")


def stamp_run(rows: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One clock reading for the whole run: date, time and version label."""
    return rows.withColumns(
        {
            "data_geracao": F.lit(run_time.date()),
            # As text, so that no time zone shifts the clock reading.
            "data_execucao": F.lit(run_time.isoformat(sep=" ")).cast("timestamp_ntz"),
            "versao": F.lit(version_label(run_time)),
        }
    )


def answer_fingerprints(history: DataFrame) -> DataFrame:
    fp = fingerprint(F.col("causa_raiz"), F.col("correcao"))
    return history.select(
        "versao",
        "id_error",
        fp.alias("fingerprint"),
        F.when(F.col("hash_resposta").isNotNull(), fp == F.col("hash_resposta")).alias("matches_stored"),
    )


# ------------------------------------------------------------ examples and prompts


def few_shot_context(curated: DataFrame, refined: DataFrame) -> DataFrame:
    """The examples every prompt shows: the first rows of each source by line_no.

    The same examples serve every error, so this is computed once per run;
    each context is a bounded top-k (30 or 10 rows).
    """

    def first(df: DataFrame, context: str, k: int) -> DataFrame:
        top = df.orderBy("line_no").limit(k)
        return top.select(
            F.lit(context).alias("context"),
            "line_no",
            "id_error",
            "causa_raiz",
            "correcao",
            *([c for c in ("description",) if c in df.columns]),
        )

    parts = [
        first(curated, "generation_base", 30),
        first(refined, "generation_refined", 10),
        first(curated, "refinement_base", 10),
    ]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return out.withColumn(
        "rank", F.row_number().over(Window.partitionBy("context").orderBy("line_no")).cast("int")
    )


def examples_blocks(context: DataFrame) -> DataFrame:
    """One row with the numbered examples of each context joined into one text."""
    entry = F.format_string(
        "%d. Erro %s: %s\n   Causa raiz: %s\n   Correcao: %s",
        F.col("rank"),
        F.col("id_error").cast("string"),
        F.coalesce(F.col("description"), F.lit("")),
        F.coalesce(F.col("causa_raiz"), F.lit("")),
        F.coalesce(F.col("correcao"), F.lit("")),
    )

    def block(name: str) -> Column:
        picked = F.collect_list(F.when(F.col("context") == name, F.struct("rank", entry.alias("text"))))
        return F.array_join(F.transform(F.array_sort(picked), lambda s: s["text"]), "\n\n").alias(name)

    return context.agg(block("generation_base"), block("generation_refined"), block("refinement_base"))


def generation_prompt(base_block: Column, refined_block: Column) -> Column:
    """Prompt asking for an error's cause, fix and confidence, in three markers."""
    refined = F.when(
        refined_block != "",
        F.concat(F.lit("\n\nRespostas refinadas por usuarios:\n"), refined_block),
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit(
            "Voce e um especialista em documentos fiscais eletronicos brasileiros "
            "(NF-e, NFC-e, CT-e). Explique a causa raiz de um erro de validacao e como corrigi-lo.\n\n"
            "Exemplos de respostas curadas:\n"
        ),
        base_block,
        refined,
        F.lit("\n\nErro a explicar:\nID: "),
        F.col("id_error").cast("string"),
        F.lit("\nDescricao: "),
        F.coalesce(F.col("description"), F.lit("")),
        F.lit("\nRegra: "),
        F.coalesce(F.col("id_regra").cast("string"), F.lit("")),
        F.lit(
            "\n\nConsidere campos do XML, regras de preenchimento, CST/CSOSN e calculos de impostos.\n"
            "Responda exatamente neste formato:\n"
            f"{CAUSE_MARKER} <texto>\n{FIX_MARKER} <texto>\n{CONFIDENCE_MARKER} <ALTA|MEDIA|BAIXA>"
        ),
    )


def refinement_prompt(base_block: Column) -> Column:
    """Prompt asking to rewrite a rejected answer with the user's suggestions.

    A section is added for each field that the user rejected and for which a
    suggestion was given.
    """
    cause_section = F.when(
        F.coalesce(
            (F.col("flag_causa_raiz_util") == F.lit(False))
            & F.col("sugestao_causa_raiz").isNotNull()
            & (F.col("sugestao_causa_raiz") != ""),
            F.lit(False),
        ),
        F.concat(F.lit("\n\nA causa raiz foi considerada inadequada. Sugestao do usuario:\n"), F.col("sugestao_causa_raiz")),
    ).otherwise(F.lit(""))
    fix_section = F.when(
        F.coalesce(
            (F.col("flag_correcao_util") == F.lit(False))
            & F.col("sugestao_correcao").isNotNull()
            & (F.col("sugestao_correcao") != ""),
            F.lit(False),
        ),
        F.concat(F.lit("\n\nA correcao foi considerada inadequada. Sugestao do usuario:\n"), F.col("sugestao_correcao")),
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit("Voce revisa respostas sobre erros em documentos fiscais eletronicos.\n\nExemplos curados:\n"),
        base_block,
        F.lit("\n\nErro: "),
        F.coalesce(F.col("inconsistencia"), F.lit("")),
        F.lit("\nCausa raiz atual: "),
        F.coalesce(F.col("causa_raiz_gerada"), F.lit("")),
        F.lit("\nCorrecao atual: "),
        F.coalesce(F.col("correcao_gerada"), F.lit("")),
        cause_section,
        fix_section,
        F.lit(
            "\n\nReescreva usando as sugestoes. Responda exatamente neste formato:\n"
            f"{REFINED_CAUSE_MARKER} <texto>\n{REFINED_FIX_MARKER} <texto>"
        ),
    )
