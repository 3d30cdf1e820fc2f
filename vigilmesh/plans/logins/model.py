"""Numeric encoding of the login log, and a logistic regression model of login success."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import DEFAULT_SEED
from vigilmesh.functions.sql import literal
from vigilmesh.operators.columns import is_complete
from vigilmesh.operators.logistic import LogisticModel
from vigilmesh.operators.metrics import (
    class_report,
    build_confusion_matrices,
    with_accuracy,
)
from vigilmesh.operators.profiling import column_info, non_null_counts
from vigilmesh.operators.splits import exact_holdout
from vigilmesh.operators.vocabulary import Vocabulary, assign_codes, distinct_values
from vigilmesh.plans.logins.log import with_outcome
from vigilmesh.session import checkpoint, new_scratch_dir, run_concurrently
from vigilmesh.sources.files import write_json
from vigilmesh.sources.tables import read_table, write_table

# Maps each categorical column of the log to its label-encoded column.
ENCODED_COLUMNS = {"username": "username_encoded", "ip_address": "ip_encoded"}
LOGIN_FEATURES = ("login_attempts", "failed_attempts", *ENCODED_COLUMNS.values())
OUTCOMES = ("failure", "success")


def clean_login_log(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the login log with a 0/1 outcome and label-encoded usernames and IP addresses.

    The vocabularies are saved alongside it so that the codes can be decoded.
    """
    output = output or new_scratch_dir(spark, "clean-logins")
    logins = read_table(spark, tables, "auth_logs")
    categorical_columns = tuple(ENCODED_COLUMNS)
    codes = write_table(
        assign_codes(distinct_values(logins, categorical_columns)),
        f"{output}/vocabularies",
    )
    encoded = Vocabulary(categorical_columns, codes).encode(
        with_outcome(logins), ENCODED_COLUMNS, strict=False
    )
    cleaned = encoded.selectExpr(
        "log_id",
        "login_attempts",
        "failed_attempts",
        "outcome AS success",
        *ENCODED_COLUMNS.values(),
    )
    return write_table(cleaned, f"{output}/cleaned_logins")


def decode_login_folder(spark: SparkSession, cleaned: str) -> DataFrame:
    """Decode the usernames and IP addresses in an output folder of ``clean_login_log``."""
    vocabulary = Vocabulary(
        tuple(ENCODED_COLUMNS), spark.read.parquet(f"{cleaned}/vocabularies")
    )
    return vocabulary.decode(
        spark.read.parquet(f"{cleaned}/cleaned_logins"), ENCODED_COLUMNS
    )


def login_logistic_fit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit the success model on all rows without nulls; return its coefficients and objective.

    The objective is the summed log loss plus an L2 penalty of half the squared weights. The model
    is saved as ``model.json`` alongside the vocabularies it depends on.
    """
    output = output or new_scratch_dir(spark, "login-model")
    complete_rows = clean_login_log(spark, tables, output).dropna()
    model = _fit_and_save(complete_rows, output)
    coefficient_names = ("w_attempts", "w_failed", "w_username", "w_ip", "intercept")
    coefficients = [*model.weights.values(), model.intercept]
    return complete_rows.selectExpr(
        "count(*) AS n",
        *(
            f"{literal(value)} AS {name}"
            for name, value in zip(coefficient_names, coefficients)
        ),
        f"{model.objective('success')} AS objective",
    )


def login_success_classifier(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    share: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the success model with ``share`` held out, and return predictions for both splits.

    Rows containing nulls are excluded and written to ``set_aside``. Also writes missing-value and
    outcome counts, and the holdout accuracy, confusion matrix and classification report.
    """
    output = output or new_scratch_dir(spark, "login-classifier")
    cleaned = clean_login_log(spark, tables, output)
    complete_predicate = is_complete(cleaned, cleaned.columns)

    def fit_and_evaluate() -> DataFrame:
        split = exact_holdout(
            cleaned.where(complete_predicate), ["log_id"], share, seed
        )
        model = _fit_and_save(split.where("NOT is_test"), output)
        predictions = write_table(
            model.predict(split).selectExpr(
                "log_id", "is_test", "success AS actual", "predicted"
            ),
            f"{output}/predictions",
        )
        confusion_matrix = build_confusion_matrices(
            predictions.where("is_test"), size=len(OUTCOMES)
        )
        metrics = write_table(
            with_accuracy(confusion_matrix, len(OUTCOMES)),
            f"{output}/held_out_accuracy",
        )
        report = class_report(metrics.selectExpr("matrix"), OUTCOMES)
        write_table(report, f"{output}/held_out_report")
        return predictions

    def write_profile() -> None:
        counts = checkpoint(non_null_counts(cleaned, ["success"]))
        write_table(column_info(cleaned, counts), f"{output}/missing_values")
        write_table(
            counts.selectExpr("success", "n_rows AS count"), f"{output}/outcome_counts"
        )

    predictions, *_ = run_concurrently(
        spark,
        fit_and_evaluate,
        write_profile,
        lambda: write_table(
            cleaned.where(f"NOT {complete_predicate}"), f"{output}/set_aside"
        ),
    )
    return predictions


def login_classification_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return holdout precision, recall and F1 per outcome for ``login_success_classifier``."""
    output = output or new_scratch_dir(spark, "login-classifier")
    login_success_classifier(spark, tables, output)
    return spark.read.parquet(f"{output}/held_out_report")


def _fit_and_save(train: DataFrame, output: str) -> LogisticModel:
    model = LogisticModel.fit(train, LOGIN_FEATURES, "success")
    write_json(train.sparkSession, f"{output}/model.json", asdict(model))
    return model
