"""Compare deterministic training jobs with single-process reference implementations."""

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_rows_equal
from vigilmesh.plans.training.jobs import (
    federated_linear_training,
    site_epoch_losses,
    site_local_training,
)


@pytest.fixture(scope="module")
def site_results(awkward_tables):
    records = brute_force.load_prepared_records(awkward_tables, is_test=False)
    initial_model = brute_force.load_saved_model(awkward_tables, 0)
    results = {}
    for site in np.unique(records.site_id).tolist():
        site_records = records.take(records.site_id == site)
        epochs = [
            brute_force.batch_in_hash_order(site_records, epoch) for epoch in (1, 2, 3)
        ]
        results[site] = (
            len(site_records.y),
            *brute_force.train_sgd(initial_model, epochs),
        )
    return results


@pytest.fixture(params=["whole sites", "large sites in legs"])
def session(request, spark):
    session = spark.newSession()
    if request.param == "large sites in legs":
        session.conf.set("spark.vigilmesh.legRows", 32)
    return session


def test_site_parameters_match_reference(session, awkward_tables, site_results):
    expected = [
        (
            site,
            index // 2 + 1,
            "bias" if index % 2 else "weight",
            tensor.ravel().tolist(),
            n,
        )
        for site, (n, model, _) in site_results.items()
        for index, tensor in enumerate(model)
    ]
    assert_rows_equal(site_local_training(session, awkward_tables), expected)


def test_site_losses_match_reference(session, awkward_tables, site_results):
    expected = [
        (site, epoch, n, -(-n // 32), loss)
        for site, (n, _, losses) in site_results.items()
        for epoch, loss in enumerate(losses, start=1)
    ]
    assert_rows_equal(site_epoch_losses(session, awkward_tables), expected)


def test_federated_linear_training_matches_reference(spark, awkward_tables):
    records = brute_force.load_prepared_records(awkward_tables, is_test=False)
    shards = brute_force.partition_by_label_skew(records).values()
    model, expected = [np.zeros((5, 41)), np.zeros(5)], []
    for round_no in (1, 2, 3):
        client_models = [
            brute_force.train_sgd(model, [[shard]] * 3)[0] for shard in shards
        ]
        model = brute_force.average_models(
            client_models, [len(shard.y) for shard in shards]
        )
        expected += [
            (round_no, "weight", *idx, value) for idx, value in np.ndenumerate(model[0])
        ]
        expected += [
            (round_no, "bias", idx, 0, value) for idx, value in enumerate(model[1])
        ]
    assert_rows_equal(federated_linear_training(spark, awkward_tables), expected)
