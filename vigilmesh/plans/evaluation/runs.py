"""Jobs that evaluate a training run from its saved artifacts, without modifying them."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.functions.classes import N_CLASSES, class_code
from vigilmesh.functions.sql import literal, aliased_columns
from vigilmesh.operators.evaluation import evaluate_in_batches
from vigilmesh.operators.lookups import Lookup, lookup_join
from vigilmesh.operators.result_files import HISTORY_FILE
from vigilmesh.operators.taxonomy import STANDARD_TAXONOMY
from vigilmesh.plans.ingest.jobs import load_lines, record_store, read_stored_records
from vigilmesh.plans.inputs import read_taxonomy, load_scoring_inputs
from vigilmesh.plans.training.jobs import DEFAULT_TRAINING_SETTINGS, federated_training
from vigilmesh.plans.training.run import TrainingSettings, evaluation_file
from vigilmesh.session import create_local_dataframe, new_scratch_dir
from vigilmesh.sources.files import read_json
from vigilmesh.sources.models import load_run, save_run
from vigilmesh.sources.tables import read_table, write_table
from vigilmesh.sources.text_files import read_lines
from vigilmesh.sources.versioned import KeyedTable


def train_and_evaluate_run(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Run ``federated_training``, then evaluate the run using only its saved artifacts."""
    output = output or new_scratch_dir(spark, "evaluated-training")
    federated_training(spark, tables, f"{output}/run", settings)
    return evaluate_run_folder(spark, f"{output}/run", tables, output)


def evaluate_run_folder(
    spark: SparkSession, run: str, tables: str, output: str
) -> DataFrame:
    """Evaluate each trained round on the test records in ``tables``, alongside its logged metrics.

    On the run's original test set, recomputed and logged metrics match unless its files are corrupt.
    """
    records_df, feature_state, networks = load_scoring_inputs(spark, tables, model=run)
    trained_networks = {
        round_no: network for round_no, network in networks.items() if round_no > 0
    }
    accuracy_by_round = dict(
        zip(trained_networks, read_json(spark, f"{run}/{HISTORY_FILE}") or [])
    )
    logs_by_round = {
        r: read_json(spark, evaluation_file(run, r)) or {} for r in trained_networks
    }
    logged_df = create_local_dataframe(
        spark,
        [
            (
                r,
                trained_networks[r].params,
                accuracy_by_round.get(r),
                logs_by_round[r].get("loss"),
            )
            for r in trained_networks
        ],
        "round_no int, params array<double>, logged_accuracy double, logged_loss double",
    )
    metrics_df = evaluate_in_batches(
        feature_state.transform(records_df.where("is_test")),
        trained_networks or networks,
    )
    report_df = metrics_df.join(logged_df, "round_no").select(
        "round_no",
        "n",
        "params",
        "matrix",
        "accuracy",
        "loss",
        "logged_accuracy",
        "logged_loss",
    )
    return write_table(report_df, f"{output}/run_evaluation")


def backtest_run_on_deliveries(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Backtest every round of a saved run on each labelled file in ``connection_lines``.

    This identifies deliveries on which a model performs poorly. Rejected files are reported in
    ``deliveries``. Records with out-of-vocabulary values are counted and written to
    ``unseen_records``, but not scored. Backtesting a file again replaces its metrics.
    """
    output = output or new_scratch_dir(spark, "backtest")
    if model is None:
        model = f"{output}/run"
        save_run(spark, model, *load_scoring_inputs(spark, tables)[1:])
    lines_df = read_table(spark, tables, "connection_lines")
    return _backtest(lines_df, read_taxonomy(spark, tables), model, output)


def backtest_folder(
    spark: SparkSession, run: str, deliveries: str, output: str
) -> DataFrame:
    """Backtest a run on a directory of labelled raw files; see ``backtest_run_on_deliveries``."""
    lines_df = read_lines(spark, deliveries).selectExpr("*", "TRUE AS is_test")
    return _backtest(lines_df, STANDARD_TAXONOMY, run, output)


def _backtest(
    lines_df: DataFrame, taxonomy: Lookup, run: str, output: str
) -> DataFrame:
    spark = lines_df.sparkSession
    feature_state, networks = load_run(spark, run)
    store = record_store(spark, f"{output}/deliveries")
    file_ids_df = load_lines(lines_df, taxonomy, store).select("file_id")
    records_df = lookup_join(
        read_stored_records(store), file_ids_df, ["file_id"], "semi"
    )

    code_cols = {
        column: f"{column}_code" for column in feature_state.vocabulary.columns
    }
    is_unseen = " OR ".join(f"{code_col} IS NULL" for code_col in code_cols.values())
    encoded_df = feature_state.vocabulary.encode(records_df, code_cols, strict=False)
    write_table(
        encoded_df.where(is_unseen).drop(*code_cols.values()),
        f"{output}/unseen_records",
    )
    in_vocab_df = encoded_df.where(f"NOT ({is_unseen})").drop(*code_cols)
    in_vocab_df = in_vocab_df.withColumnsRenamed(
        {code_col: column for column, code_col in code_cols.items()}
    )
    test_df = feature_state.standardize(in_vocab_df).selectExpr(
        "*", f"{class_code('category')} AS class_code"
    )
    round_metrics_df = evaluate_in_batches(test_df, networks, ["line_no"], ["file_id"])

    # Store one row per file, so the upsert also clears stale metrics if the file is now rejected.
    by_round_expr = "map_from_entries(collect_list(struct(round_no, struct(n, matrix, accuracy, loss))))"
    file_metrics_df = round_metrics_df.groupBy("file_id").agg(
        *aliased_columns(by_round=by_round_expr)
    )
    unseen_counts_df = encoded_df.groupBy("file_id").agg(
        *aliased_columns(n_unseen=f"count_if({is_unseen})")
    )
    tested_files_df = unseen_counts_df.selectExpr(
        "*", f"CAST({literal(list(networks))} AS ARRAY<INT>) AS rounds"
    )
    per_file_df = file_ids_df.join(tested_files_df.hint("merge"), "file_id", "left")
    per_file_df = per_file_df.join(file_metrics_df.hint("merge"), "file_id", "left")
    metrics_table = KeyedTable(
        spark, f"{output}/figures", ["file_id"], per_file_df.schema
    )
    metrics_table.upsert(per_file_df)

    rounds_df = metrics_table.read().selectExpr("*", "explode(rounds) AS round_no")
    return rounds_df.selectExpr(
        "*", "try_element_at(by_round, round_no) AS found"
    ).selectExpr(
        "file_id",
        "round_no",
        "coalesce(found.n, 0) AS n",
        "n_unseen",
        f"coalesce(found.matrix, {literal([[0] * N_CLASSES] * N_CLASSES)}) AS matrix",
        "found.accuracy",
        "found.loss",
    )
