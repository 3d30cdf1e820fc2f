"""Tests for training run results, saved artifacts and restart behavior."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.awkward_tables import write_table
from vigilmesh.domain import DETECTOR_LAYERS
from vigilmesh.operators.full_batch_training import train_pooled
from vigilmesh.operators.network import Network
from vigilmesh.plans.archive.jobs import run_folder_report
from vigilmesh.plans.training.jobs import (
    client_epoch_losses,
    federated_training,
    federated_training_resume,
)
from vigilmesh.plans.training.sweep import federated_settings_sweep
from vigilmesh.session import create_local_dataframe


def get_model_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in folder.glob("models/**/*.parquet")
    }


def test_pooled_training_is_independent_of_partitioning(spark, cramped, awkward_tables):
    train = brute_force.load_prepared_records(awkward_tables, is_test=False)
    initial_network = Network.random(DETECTOR_LAYERS, 1)
    model = [tensor for layer in initial_network.tensors() for tensor in layer]
    first_moments = second_moments = [0.0] * len(model)
    for t in (1, 2, 3):
        _, gradients = brute_force.compute_loss_and_gradients(model, train.x, train.y)
        first_moments = [0.8 * m + 0.2 * g for m, g in zip(first_moments, gradients)]
        second_moments = [
            0.95 * v + 0.05 * g**2 for v, g in zip(second_moments, gradients)
        ]
        model = [
            tensor - 0.03 * m / (1 - 0.8**t) / (np.sqrt(v / (1 - 0.95**t)) + 1e-8)
            for tensor, m, v in zip(model, first_moments, second_moments)
        ]
    for session, num_partitions in ((spark, 1), (cramped, 7)):
        df = create_local_dataframe(
            session, zip(train.x, train.y), "features array<double>, class_code long"
        )
        trained = train_pooled(
            df.repartition(num_partitions), initial_network, steps=3, learning_rate=0.03
        )
        assert trained.params == pytest.approx(
            np.concatenate(model, axis=None), abs=1e-6
        )
