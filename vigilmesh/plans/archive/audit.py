"""Jobs that audit a run's artifacts for completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.functions.classes import accuracy
from vigilmesh.functions.sql import literal, aliased_columns
from vigilmesh.operators.result_files import (
    CONFUSION_FILE,
    HISTORY_FILE,
    stored_histories,
    stored_matrices,
    stray_files,
)
from vigilmesh.session import checkpoint, new_scratch_dir, run_concurrently
from vigilmesh.sources.tables import read_table, write_table
from vigilmesh.sources.text_files import read_result_files


def audit_run_folders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report missing, unreadable, unexpected and inconsistent files for each archived run.

    ``gap`` is the last accuracy in the run's history minus the mean accuracy of its clients'
    confusion matrices, and is zero for a consistent run. Affected files are listed in
    ``file_problems``.
    """
    return _write_audit(
        read_table(spark, tables, "result_files"),
        output or new_scratch_dir(spark, "audit"),
    )


def audit_runs_on_disk(spark: SparkSession, runs: str, output: str) -> DataFrame:
    """Audit the run directories in ``runs`` and return their histories; see ``audit_run_folders``."""
    files_df = read_result_files(spark, runs).where("NOT file_name <=> 'settings.json'")
    return _write_audit(files_df, output)


def _write_audit(files_df: DataFrame, output: str) -> DataFrame:
    histories_df, matrices_df, unexpected_files_df = run_concurrently(
        files_df.sparkSession,
        lambda: checkpoint(stored_histories(files_df)),
        lambda: checkpoint(stored_matrices(files_df)),
        lambda: checkpoint(stray_files(files_df)),
    )
    matrix_file_expr = f"replace({literal(CONFUSION_FILE)}, '{{}}', string(client_id))"
    problems_df = (
        unexpected_files_df.selectExpr("run_id", "file_name", "'stray' AS problem")
        .union(histories_df.selectExpr("run_id", literal(HISTORY_FILE), "problem"))
        .union(matrices_df.selectExpr("run_id", matrix_file_expr, "problem"))
    )
    write_table(problems_df.where("problem IS NOT NULL"), f"{output}/file_problems")

    agg_exprs = aliased_columns(
        n_matrices="count(matrix)",
        n_unreadable="count(problem)",
        n_stray="count(file_name)",
        matrix_accuracy=f"avg({accuracy('CAST(matrix AS ARRAY<ARRAY<DOUBLE>>)')})",
    )
    run_stats_df = (
        matrices_df.unionByName(unexpected_files_df, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(*agg_exprs)
    )
    audit_df = histories_df.join(
        run_stats_df.hint("merge"), "run_id", "left"
    ).selectExpr(
        "run_id",
        "coalesce(problem, 'read') AS history_status",
        "history",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("n_matrices", "n_unreadable", "n_stray")
        ),
        "matrix_accuracy",
        "try_element_at(history, -1) - matrix_accuracy AS gap",
    )
    return write_table(audit_df, f"{output}/audit")
