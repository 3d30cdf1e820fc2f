"""Reproducible local training: exact sequential SGD per client, in a deterministic record order.

In epoch e, a client's records are sorted by the MD5 hash of the string ``e:<row id>``. Each step
depends on the previous one, so a client's training cannot be parallelised, but its data does not
have to fit in one task. A large client's records are sorted and packed into ordered chunks
(``piece``) across the cluster. Training then runs in segments (``leg``): bounded-size tasks that
checkpoint their state to Parquet for the next segment.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vigilmesh.functions.sql import aliased_columns, quoted
from vigilmesh.operators.blocks import BLOCK_SCHEMA, pack_block, unpack_blocks
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.operators.network import SgdConfig, Network, as_matrix
from vigilmesh.session import (
    TRAINING_SEGMENT_ROWS,
    checkpoint,
    new_scratch_dir,
    run_concurrently,
)

_CHUNKS_PER_SEGMENT = 16
_RESULT_SCHEMA = (
    "client_id bigint, n_examples bigint, params array<double>, losses array<double>"
)


def train_sequentially(
    records: DataFrame, client_col: str, row_id: str, start: Network, descent: SgdConfig
) -> DataFrame:
    """Train one copy of the initial network ``start`` per value of the integer ``client_col``.

    Returns one row per ``client_id`` with ``n_examples``, the final ``params``, and ``losses``,
    the sum of the batch losses for each epoch.
    """
    spark = records.sparkSession
    records = records.selectExpr(
        f"bigint({quoted(client_col)}) AS client_id",
        f"{quoted(row_id)} AS row_id",
        "class_code",
        "features",
    )
    size_aggs = aliased_columns(
        n_examples="count(*)",
        epoch_legs=f"ceil(count(*) / {TRAINING_SEGMENT_ROWS.of(spark)})",
    )
    large_clients = checkpoint(
        records.groupBy("client_id").agg(*size_aggs).where("epoch_legs > 1")
    )
    if large_clients.isEmpty():
        return _train_small_clients(records, start, descent)
    joined = lookup_join(
        records, large_clients.drop("n_examples"), ["client_id"], "left"
    )
    small_results, large_results = run_concurrently(
        spark,
        lambda: checkpoint(
            _train_small_clients(joined.where("epoch_legs IS NULL"), start, descent)
        ),
        lambda: _train_large_clients(
            joined.where("epoch_legs > 1"), large_clients, start, descent
        ),
    )
    return small_results.unionByName(large_results)


@dataclass
class _Chain:
    """A client's training state. ``waiting`` buffers a partial batch, class code last in each row."""

    params: np.ndarray
    velocity: np.ndarray
    losses: np.ndarray
    waiting: np.ndarray

    @classmethod
    def begin(cls, start: Network, epochs: int) -> "_Chain":
        return cls(
            start.params.copy(),
            np.zeros_like(start.params),
            np.zeros(epochs),
            np.zeros(0),
        )


def _epoch_sort_key(epoch: int | str) -> str:
    return f"md5(concat({epoch}, ':', row_id))"


def _argsort_by_key(records: pa.Table, key: str) -> np.ndarray:
    return pc.sort_indices(
        records, [(key, "ascending"), ("row_id", "ascending")]
    ).to_numpy()


def _train_small_clients(
    records: DataFrame, start: Network, descent: SgdConfig
) -> DataFrame:
    """Run all epochs for clients whose records fit in a single segment."""

    def train_client(client_records: pa.Table) -> pa.Table:
        state = _Chain.begin(start, descent.epochs)
        network = Network(start.layers, state.params)
        features = as_matrix(client_records["features"])
        classes = client_records["class_code"].to_numpy()
        for epoch in range(descent.epochs):
            order = _argsort_by_key(client_records, f"key_{epoch + 1}")
            state.losses[epoch] = descent.sweep(
                network, state.velocity, features[order], classes[order]
            )
        result = {
            "n_examples": [client_records.num_rows],
            "params": [state.params],
            "losses": [state.losses],
        }
        return pa.table({"client_id": client_records["client_id"][:1], **result})

    sort_keys = [
        f"{_epoch_sort_key(epoch)} AS key_{epoch}"
        for epoch in range(1, descent.epochs + 1)
    ]
    return (
        records.selectExpr("*", *sort_keys)
        .groupBy("client_id")
        .applyInArrow(train_client, _RESULT_SCHEMA)
    )


def _train_large_clients(
    records: DataFrame, large_clients: DataFrame, start: Network, descent: SgdConfig
) -> DataFrame:
    """Train the large clients in parallel, with one Spark job per segment."""
    spark = records.sparkSession
    scratch_dir = new_scratch_dir(spark, "training-legs")
    packed = _pack_epoch_chunks(records, descent.epochs)
    packed.write.partitionBy("leg").parquet(f"{scratch_dir}/pieces")
    chunks = spark.read.schema(packed.schema).parquet(f"{scratch_dir}/pieces")

    null_state_exprs = [
        f"CAST(NULL AS ARRAY<DOUBLE>) AS {name}" for name in _Chain.__annotations__
    ]
    states = large_clients.selectExpr("*", *null_state_exprs)
    schema = states.schema.toNullable()
    n_segments = f"{descent.epochs} * epoch_legs"
    for segment in range(large_clients.selectExpr(f"max({n_segments})").first()[0]):
        active_states = states.where(f"{segment} < {n_segments}").groupBy("client_id")
        cogrouped = active_states.cogroup(
            chunks.where(f"leg = {segment}").groupBy("client_id")
        )
        updated_states = cogrouped.applyInArrow(
            partial(_train_segment, start, descent, segment), schema
        )
        updated_states.write.parquet(f"{scratch_dir}/states/leg={segment}")
        states = spark.read.schema(schema).parquet(
            f"{scratch_dir}/states/leg={segment}"
        )
    final_states = (
        spark.read.schema(schema)
        .parquet(f"{scratch_dir}/states")
        .where(f"leg = {n_segments} - 1")
    )
    return final_states.selectExpr("client_id", "n_examples", "params", "losses")


def _pack_epoch_chunks(records: DataFrame, epochs: int) -> DataFrame:
    """Range-partition each epoch into sorted chunks by the uniformly distributed sort key prefix."""

    def pack_chunk(group_key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        block = pack_block(chunk.take(_argsort_by_key(chunk, "key")))
        return pa.table({"client_id": [group_key[0]], "piece": [group_key[1]], **block})

    chunks_per_epoch = f"(epoch_legs * {_CHUNKS_PER_SEGMENT})"
    normalized_key = "conv(substr(key, 1, 12), 16, 10) / pow(16, 12)"
    return (
        records.selectExpr("*", f"explode(sequence(1, {epochs})) AS epoch")
        .selectExpr("*", f"{_epoch_sort_key('epoch')} AS key")
        .selectExpr(
            "*",
            f"(epoch - 1) * {chunks_per_epoch} + floor({normalized_key} * {chunks_per_epoch}) AS piece",
        )
        .groupBy("client_id", "piece")
        .applyInArrow(pack_chunk, f"client_id bigint, piece bigint, {BLOCK_SCHEMA}")
        .selectExpr("*", f"piece DIV {_CHUNKS_PER_SEGMENT} AS leg")
    )


def _train_segment(
    start: Network, descent: SgdConfig, leg: int, states: pa.Table, pieces: pa.Table
) -> pa.Table:
    """Resume one client's training on the chunks of segment ``leg`` and return the new state."""
    (state_row,) = states.to_pylist()
    state = _Chain.begin(start, descent.epochs)
    if leg > 0:
        state = _Chain(*(np.array(state_row[name]) for name in vars(state)))
    network = Network(start.layers, state.params)
    epoch, segment_in_epoch = divmod(leg, state_row["epoch_legs"])

    def train_on_rows(rows: np.ndarray) -> None:
        if len(rows):
            classes = rows[:, -1].astype(int)
            state.losses[epoch] += descent.sweep(
                network, state.velocity, rows[:, :-1], classes
            )

    partial_batch = state.waiting.reshape(-1, start.layers[0] + 1)
    for _, features, classes in unpack_blocks(pieces.sort_by("piece").to_batches()):
        rows = np.concatenate([partial_batch, np.column_stack([features, classes])])
        full_batches, partial_batch = np.split(
            rows, [len(rows) - len(rows) % descent.batch_size]
        )
        train_on_rows(full_batches)
    if segment_in_epoch + 1 == state_row["epoch_legs"]:
        train_on_rows(partial_batch)
        partial_batch = partial_batch[:0]
    state.waiting = partial_batch.ravel()
    return pa.Table.from_pylist([state_row | vars(state)], states.schema)
