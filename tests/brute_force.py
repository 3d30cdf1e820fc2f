"""Plain single-process versions of the training algorithms, sharing no code with the library."""

import hashlib
from typing import NamedTuple

import numpy as np

from tests.compare import STATEMENTS, run_sql


class Records(NamedTuple):
    record_id: np.ndarray
    site_id: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def take(self, index) -> "Records":
        return Records(*(column[index] for column in self))


def prepared_records(tables: str, is_test: bool) -> Records:
    rows = run_sql(
        f"SELECT record_id, site_id, features, class_code FROM ({STATEMENTS['prepare_datasets']})"
        f" JOIN connections USING (record_id, is_test) WHERE is_test = {is_test} ORDER BY 1",
        tables,
    )
    return Records(*(np.array(column.to_pylist()) for column in rows.columns))


def saved_model(tables: str, round_no: int) -> list[np.ndarray]:
    """Weights and biases, alternating."""
    tensors = run_sql(
        "SELECT kind, max(out_idx) + 1 AS n_out, list(param ORDER BY out_idx, in_idx) AS params"
        f" FROM model_params WHERE round_no = {round_no}"
        " GROUP BY layer, kind ORDER BY layer, kind DESC",
        tables,
    )
    return [
        np.reshape(t["params"], (t["n_out"], -1) if t["kind"] == "weight" else -1)
        for t in tensors.to_pylist()
    ]


def activations(model: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    values = [x]
    for index in range(0, len(model), 2):
        z = values[-1] @ model[index].T + model[index + 1]
        values.append(z if index == len(model) - 2 else np.where(z > 0, z, 0))
    return values


def loss_and_gradients(
    model, x, y, class_weights=None
) -> tuple[float, list[np.ndarray]]:
    *inputs, logits = activations(model, x)
    log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    weights = np.ones(len(y)) if class_weights is None else np.array(class_weights)[y]
    weights = weights / weights.sum()
    delta = (np.exp(log_p) - np.eye(logits.shape[1])[y]) * weights[:, None]
    gradients = []
    for layer in reversed(range(len(inputs))):
        gradients = [delta.T @ inputs[layer], delta.sum(axis=0), *gradients]
        delta = (delta @ model[2 * layer]) * (inputs[layer] > 0)
    return -weights @ log_p[np.arange(len(y)), y], gradients


def descend(model, epochs, class_weights=None) -> tuple[list[np.ndarray], list[float]]:
    """Train on ``epochs``, each a list of batches of records; give the model and epoch losses."""
    velocity, losses = [np.zeros_like(tensor) for tensor in model], []
    for batches in epochs:
        losses.append(0.0)
        for batch in batches:
            loss, gradients = loss_and_gradients(model, batch.x, batch.y, class_weights)
            velocity = [0.9 * v + g for v, g in zip(velocity, gradients)]
            model = [tensor - 0.01 * v for tensor, v in zip(model, velocity)]
            losses[-1] += loss
    return model, losses


def in_batches(records: Records, order) -> list[Records]:
    return [
        records.take(order[start : start + 32]) for start in range(0, len(order), 32)
    ]


def in_hash_order(records: Records, epoch: int) -> list[Records]:
    keys = [
        hashlib.md5(f"{epoch}:{each}".encode()).hexdigest()
        for each in records.record_id
    ]
    return in_batches(records, np.argsort(keys))


def label_skew_clients(records: Records) -> dict[int, Records]:
    clients = {
        c: records.take((records.y >= c) & (records.y <= c + 2)) for c in range(3)
    }
    return {client: held for client, held in clients.items() if len(held.y)}


def average(models: list[list[np.ndarray]], sizes: list[int]) -> list[np.ndarray]:
    return [
        sum(n * tensor for n, tensor in zip(sizes, same)) / sum(sizes)
        for same in zip(*models)
    ]


def federated_round(
    model, records: Records, round_no: int
) -> tuple[list[np.ndarray], list[tuple]]:
    """One round of the label-skew federation with seed 42; also each client's epoch losses."""
    clients = label_skew_clients(records)
    trained = []
    log = []
    for client, held in clients.items():
        shuffler, n = np.random.default_rng([42, round_no, 0, client]), len(held.y)
        epochs = [in_batches(held, shuffler.permutation(n)) for _ in range(3)]
        local, losses = descend(model, epochs)
        trained.append(local)
        log += [(client, epoch, n, loss) for epoch, loss in enumerate(losses, start=1)]
    return average(trained, [len(held.y) for held in clients.values()]), log


def logistic_minimum(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The weights and then the intercept, by Newton's method."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    theta = np.zeros(design.shape[1])
    for _ in range(50):
        p = np.exp(-np.logaddexp(0, -design @ theta))
        curvature = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        theta -= np.linalg.solve(curvature, design.T @ (p - y) + penalty @ theta)
    return theta


def logistic_objective(theta: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    margins = (2 * y - 1) * (x @ theta[:-1] + theta[-1])
    return np.logaddexp(0, -margins).sum() + theta[:-1] @ theta[:-1] / 2
