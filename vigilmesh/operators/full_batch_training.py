"""Full-batch training: every step uses all records of a client or of the pooled dataset.

A full-batch gradient is a plain sum, so each task aggregates its own partition. One scan serves
all clients, no record is shuffled or replicated, and no random seed is needed.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilmesh.errors import NoTrainingRecordsError
from vigilmesh.operators.averaging import ModelAverage, collect_averages
from vigilmesh.operators.blocks import BLOCK_SCHEMA, pack_block, unpack_blocks
from vigilmesh.operators.network import SgdConfig, Network
from vigilmesh.session import checkpoint

# Full-batch gradients have no sampling noise to smooth out, so Adam can use low beta values.
_MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.95


def train_full_batch(
    records: DataFrame,
    client_classes: Mapping[int, Sequence[int]],
    initial_model: Network,
    sgd_config: SgdConfig,
    rounds: int,
) -> Iterator[Network]:
    """Yield the global model after each round; each client takes one step per epoch.

    ``records`` must have ``features`` and ``class_code`` columns. ``client_classes`` maps each
    client to its classes. Clients without records are skipped.
    """
    blocks = _pack_blocks(records)
    global_model = initial_model
    for _ in range(rounds):
        local_models = {
            client: Network(global_model.layers, global_model.params.copy())
            for client in client_classes
        }
        velocity = {
            client: np.zeros_like(global_model.params) for client in client_classes
        }
        for _ in range(sgd_config.epochs):
            gradients = _compute_mean_gradients(blocks, client_classes, local_models)
            for client, gradient in gradients.items():
                sgd_config.step(
                    local_models[client].params, velocity[client], gradient.params
                )
        client_params = [local_models[client].params for client in gradients]
        client_sizes = [gradient.n_examples for gradient in gradients.values()]
        global_model = Network(
            global_model.layers, np.average(client_params, axis=0, weights=client_sizes)
        )
        yield global_model


def train_pooled(
    records: DataFrame, initial_model: Network, steps: int, learning_rate: float
) -> Network:
    """Train one model with Adam (Kingma and Ba, 2015), one Spark job per step at any data size."""
    blocks = _pack_blocks(records)
    pooled_classes = {0: range(initial_model.layers[-1])}
    network = initial_model
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        # Round to float32 to mask differences caused by the summation order across tasks.
        raw_gradient = _compute_mean_gradients(blocks, pooled_classes, {0: network})[
            0
        ].params
        gradient = np.float64(np.float32(raw_gradient))
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
        direction = first_moment / (1 - _MEAN_DECAY**step) / denominator
        network = Network(
            initial_model.layers, network.params - learning_rate * direction
        )
    return network


def _pack_blocks(records: DataFrame) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(pack_block(batch)) for batch in batches if batch.num_rows
        )

    return checkpoint(
        records.selectExpr("features", "class_code").mapInArrow(
            pack_batches, BLOCK_SCHEMA
        )
    )


def _compute_mean_gradients(
    blocks: DataFrame,
    client_classes: Mapping[int, Sequence[int]],
    networks: Mapping[int, Network],
) -> dict[int, ModelAverage]:
    """Return each client's record count and the mean gradient of its local network."""

    def compute_partition_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = dict.fromkeys(networks, 0.0)
        counts = dict.fromkeys(networks, 0)
        for _, features, labels in unpack_blocks(batches):
            for client, network in networks.items():
                client_mask = np.isin(labels, client_classes[client])
                sums[client] += network.gradient_sum(
                    features[client_mask], labels[client_mask]
                )
                counts[client] += int(client_mask.sum())
        for client, n in counts.items():
            if n:
                yield pa.record_batch(
                    {
                        "client": [client],
                        "n_examples": [n],
                        "params": [sums[client] / n],
                    }
                )

    schema = "client bigint, n_examples bigint, params array<double>"
    gradients = collect_averages(
        blocks.mapInArrow(compute_partition_gradients, schema), "client"
    )
    if not gradients:
        raise NoTrainingRecordsError
    return gradients
