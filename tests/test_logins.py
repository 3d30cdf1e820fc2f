import json
import math
from pathlib import Path

import numpy as np
import pytest

from tests.brute_force import fit_logistic_newton, logistic_objective
from tests.compare import EXPECTED_SQL, assert_rows_equal, to_sorted_rows, run_sql
from vigilmesh.operators.logistic import LogisticModel
from vigilmesh.plans.logins.model import (
    LOGIN_FEATURES,
    decode_login_folder,
    login_classification_report,
    login_logistic_fit,
    login_success_classifier,
)


def complete_entries(tables: str):
    return run_sql(EXPECTED_SQL["clean_login_log"], tables).drop_null().to_pandas()


def build_design_matrix(logins) -> tuple[np.ndarray, np.ndarray]:
    return logins[list(LOGIN_FEATURES)].to_numpy(float), logins.success.to_numpy(float)


def test_fit_minimizes_objective_and_encoding_round_trips(
    spark, awkward_tables, output
):
    n, *theta, objective = login_logistic_fit(spark, awkward_tables, output).first()
    x, y = build_design_matrix(complete_entries(awkward_tables))
    assert n == len(y)
    assert objective == pytest.approx(
        logistic_objective(np.array(theta), x, y), rel=1e-12
    )
    assert objective == pytest.approx(
        logistic_objective(fit_logistic_newton(x, y), x, y), rel=1e-7
    )
    assert json.loads(Path(output, "model.json").read_text())["intercept"] == theta[-1]

    decoded_df = decode_login_folder(spark, output)
    original = run_sql(
        "SELECT log_id, username, ip_address FROM auth_logs", awkward_tables
    )
    assert_rows_equal(
        decoded_df.select("log_id", "username", "ip_address"), to_sorted_rows(original)
    )


def test_classifier_fits_on_training_split_only(spark, tables):
    logins = complete_entries(tables)
    scored = (
        login_success_classifier(spark, tables).toPandas().merge(logins, on="log_id")
    )
    assert len(scored) == len(logins) and (scored.actual == scored.success).all()
    assert scored.is_test.sum() == math.ceil(3 * len(scored) / 10)
    theta = fit_logistic_newton(*build_design_matrix(scored[~scored.is_test]))
    assert (
        np.mean(
            (build_design_matrix(scored)[0] @ theta[:-1] + theta[-1] > 0)
            == scored.predicted
        )
        >= 0.999
    )
    assert (scored.actual == scored.predicted)[scored.is_test].mean() >= 0.88


def test_classification_report_uses_holdout_set(spark, awkward_tables, output):
    report = login_classification_report(spark, awkward_tables, output).toPandas()
    predictions = spark.read.parquet(f"{output}/predictions").toPandas()
    holdout = predictions[predictions.is_test]
    report = report.set_index("entry")
    assert report.f1["accuracy"] == pytest.approx(
        (holdout.actual == holdout.predicted).mean()
    )
    assert report.recall["success"] == pytest.approx(
        holdout.query("actual == 1").predicted.mean()
    )
    assert report.support["failure"] == (holdout.actual == 0).sum()
    n_logins = run_sql("SELECT * FROM auth_logs", awkward_tables).num_rows
    assert spark.read.parquet(f"{output}/set_aside").count() == n_logins - len(
        predictions
    )


@pytest.mark.parametrize("rows", [0, 5])
def test_fit_requires_both_classes(spark, rows):
    with pytest.raises(ValueError, match="both outcomes"):
        LogisticModel.fit(
            spark.range(rows).selectExpr("id", "1 AS success"), ["id"], "success"
        )


def test_fit_raises_when_not_converged(spark):
    df = spark.range(200).selectExpr(
        "id AS a", "id * id % 17 AS b", "int(id % 3 = 0) AS y"
    )
    with pytest.raises(ArithmeticError, match="did not converge"):
        LogisticModel.fit(df, ["a", "b"], "y", iterations=2)
