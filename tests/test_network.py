import numpy as np
import pytest

from tests import brute_force
from vigilmesh.domain import DETECTOR_LAYERS
from vigilmesh.operators.network import SgdConfig, Network
from vigilmesh.operators.scoring import score


def test_random_initialization_is_seeded_and_bounded():
    network = Network.random(DETECTOR_LAYERS, seed=1)
    assert len(network.params) == 4933
    assert np.array_equal(
        network.params, Network.random(DETECTOR_LAYERS, seed=1).params
    )
    assert not np.array_equal(
        network.params, Network.random(DETECTOR_LAYERS, seed=2).params
    )
    for (weights, bias), fan_in in zip(network.tensors(), DETECTOR_LAYERS):
        assert 0.95 < np.abs(weights).max() * fan_in**0.5 <= 1
        assert np.abs(bias).max() * fan_in**0.5 <= 1


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.random((4, 6, 3, 5), seed=0)
    x = rng.normal(size=(20, 4))
    y = rng.integers(0, 5, 20)

    def loss(params):
        logits = Network(network.layers, params).logits(x)
        return (np.logaddexp.reduce(logits, axis=1) - logits[np.arange(20), y]).sum()

    perturbations = 1e-6 * np.eye(len(network.params))
    numerical_gradient = [
        (loss(network.params + d) - loss(network.params - d)) / 2e-6
        for d in perturbations
    ]
    assert network.gradient_sum(x, y) == pytest.approx(numerical_gradient, abs=1e-7)


def test_two_sgd_steps_match_hand_computed_values():
    network = Network.zeros((2, 2))
    velocity = np.zeros(6)
    x, y = np.array([[1.0, 2.0]]), np.array([0])
    losses = [SgdConfig().sweep(network, velocity, x, y) for _ in range(2)]
    assert losses == pytest.approx([0.693147, 0.663597], abs=1e-6)
    assert network.params == pytest.approx(
        0.014350045 * np.array([1, 2, -1, -2, 1, -1]), abs=1e-9
    )


@pytest.mark.parametrize("class_weights", [None, (1e-9, 0.5, 2.0)])
def test_epoch_with_partial_last_batch_matches_reference_sgd(class_weights):
    rng = np.random.default_rng(0)
    ids = np.arange(70)
    records = brute_force.Records(
        ids, ids, rng.normal(size=(70, 4)), rng.integers(0, 3, 70)
    )
    network = Network.random((4, 6, 3), seed=0)
    initial_model = [tensor.copy() for layer in network.tensors() for tensor in layer]
    batches = brute_force.split_into_batches(records, ids)
    model, losses = brute_force.train_sgd(initial_model, [batches], class_weights)

    sgd = SgdConfig(class_weights=class_weights)
    loss = sgd.sweep(network, np.zeros_like(network.params), records.x, records.y)
    assert [loss] == pytest.approx(losses, rel=1e-12)
    assert network.params == pytest.approx(np.concatenate(model, axis=None), abs=1e-14)


def test_gradient_clipping_bounds_outlier_updates_only():
    def compute_update_norm(feature_value: float, max_norm: float) -> float:
        rng = np.random.default_rng(0)
        x = rng.normal(size=(320, 41))
        y = rng.integers(0, 5, 320)
        x[100, 7] = feature_value
        initial_network, network = (
            Network.random(DETECTOR_LAYERS, seed=0) for _ in range(2)
        )
        SgdConfig(max_gradient_norm=max_norm).sweep(network, np.zeros(4933), x, y)
        return np.linalg.norm(network.params - initial_network.params)

    assert compute_update_norm(1.0, max_norm=10) == compute_update_norm(
        1.0, max_norm=np.inf
    )
    assert (
        compute_update_norm(1e6, max_norm=10)
        < 2
        < 100
        < compute_update_norm(1e6, max_norm=np.inf)
    )


def test_identical_features_yield_identical_logits_across_partitions(cramped):
    features_expr = (
        "transform(sequence(1, 41), i -> float(sin(i * (id % 7 + 1)))) AS features"
    )
    records_df = cramped.range(1000, numPartitions=3).selectExpr(features_expr)
    scored_df = score(records_df, Network.random(DETECTOR_LAYERS, seed=0))
    assert scored_df.select("logits").distinct().count() == 7
