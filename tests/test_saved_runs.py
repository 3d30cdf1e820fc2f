"""Tests for evaluating, backtesting, auditing and comparing saved training runs."""

import json
import random
import shutil

import numpy as np
import pytest

from tests import brute_force
from tests.awkward_tables import write_table
from tests.compare import EXPECTED_SQL, assert_rows_equal, to_sorted_rows, run_sql
from vigilmesh.domain import CLASSES
from vigilmesh.plans.archive.audit import audit_run_folders, audit_runs_on_disk
from vigilmesh.plans.archive.jobs import archived_run_summary
from vigilmesh.plans.evaluation.runs import (
    backtest_folder,
    evaluate_run_folder,
    train_and_evaluate_run,
)
from vigilmesh.plans.evaluation.saved_models import (
    evaluate_saved_models,
    site_model_accuracy,
)
from vigilmesh.plans.evaluation.sites import site_federation_gain
from vigilmesh.plans.scoring.comparison import compare_models_on_uploads
from vigilmesh.plans.scoring.jobs import score_uploads
from vigilmesh.sources.models import load_run


def compute_accuracy_and_loss(model, records):
    predicted = brute_force.forward_pass(model, records.x)[-1].argmax(axis=1)
    loss, _ = brute_force.compute_loss_and_gradients(model, records.x, records.y)
    return float(np.mean(predicted == records.y)), float(loss)


def test_count_overflow_in_one_run_does_not_affect_other_runs(spark, tmp_path):
    def make_file_row(run, client, count):
        body = json.dumps((np.eye(5) * count).tolist())
        return 10 * run + client, run, f"confusion_client_{client}.json", None, body

    write_table(
        tmp_path,
        "result_files",
        [make_file_row(1, 0, 1e18), make_file_row(1, 1, 1e18), make_file_row(2, 0, 3)],
    )
    summary = archived_run_summary(spark, str(tmp_path)).select(
        "run_id", "n", "accuracy"
    )
    assert_rows_equal(summary, [(1, None, 1.0), (2, 15, 1.0)])
    assert_rows_equal(
        audit_run_folders(spark, str(tmp_path)).select("matrix_accuracy"), [(1.0,)] * 2
    )


def test_model_comparison_scores_uploads_with_linear_and_mlp_models(
    spark, awkward_tables, output
):
    comparison = compare_models_on_uploads(spark, awkward_tables, output)
    state, linear = load_run(spark, f"{output}/linear_run")
    models = (
        list(linear[3].tensors()[0]),
        brute_force.load_saved_model(awkward_tables, 3),
    )
    means, scales = np.array([(scale.mean, scale.scale) for scale in state.scales]).T
    expected = []
    for *fields, encoded, _ in to_sorted_rows(
        run_sql(EXPECTED_SQL["score_uploads"], awkward_tables)
    ):
        for model in models:
            logits = brute_force.forward_pass(
                model, np.float32((encoded - means) / scales)
            )[-1]
            fields += [
                CLASSES[logits.argmax()],
                float(1 / np.exp(logits - logits.max()).sum()),
            ]
        expected.append((*fields, fields[2] == fields[4]))
    assert_rows_equal(comparison, expected)
    linear_scores = score_uploads(spark, awkward_tables, model=f"{output}/linear_run")
    assert_rows_equal(linear_scores.drop("encoded"), [row[:3] for row in expected])


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_each_site_is_evaluated_with_local_and_global_models(
    request, awkward_tables, session
):
    train, test = (
        brute_force.load_prepared_records(awkward_tables, is_test)
        for is_test in (False, True)
    )
    initial_model = brute_force.load_saved_model(awkward_tables, 0)
    local_models = {}
    sizes = {}
    for site in set(train.site_id):
        site_records = train.take(train.site_id == site)
        epochs = [
            brute_force.batch_in_hash_order(site_records, epoch) for epoch in (1, 2, 3)
        ]
        local_models[site], sizes[site] = brute_force.train_sgd(initial_model, epochs)[
            0
        ], len(site_records.y)
    global_model = brute_force.average_models(
        list(local_models.values()), list(sizes.values())
    )
    expected = []
    for site in set(test.site_id):
        site_records = test.take(test.site_id == site)
        global_metrics = compute_accuracy_and_loss(global_model, site_records)
        local_metrics = (
            compute_accuracy_and_loss(local_models[site], site_records)
            if site in local_models
            else (None, None)
        )
        gain = global_metrics[0] - local_metrics[0] if site in local_models else None
        metrics = (
            local_metrics[0],
            global_metrics[0],
            local_metrics[1],
            global_metrics[1],
            gain,
        )
        expected.append((int(site), sizes.get(site, 0), len(site_records.y), *metrics))
    assert_rows_equal(
        site_federation_gain(request.getfixturevalue(session), awkward_tables), expected
    )
