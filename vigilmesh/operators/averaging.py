"""Federated averaging: the mean of parameter vectors, weighted by training example count.

See McMahan et al., "Communication-Efficient Learning of Deep Networks from Decentralized Data".
"""

from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from vigilmesh.functions.sql import array_of, aliased_columns
from vigilmesh.operators.lookups import lookup_join
from vigilmesh.session import checkpoint

# Vectors are summed in chunks of this many scalar columns. This lets Spark partially aggregate any
# number of clients before the shuffle, and shuffle one key per chunk instead of one per value.
_PARAMS_PER_CHUNK = 32


class ModelAverage(NamedTuple):
    params: np.ndarray
    n_examples: int


def average_param_chunks(updates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average ``params`` weighted by ``n_examples``, returning one row per group and chunk.

    Each row holds the chunk's ``start`` and ``params``, and the group's ``n_clients`` and total
    ``n_examples``. The total is null on 64-bit overflow, so one bogus count cannot fail all runs.
    Input rows may be partial averages, in which case they carry ``weight`` and ``n_clients``.
    """
    if "weight" not in updates.columns:
        updates = updates.selectExpr(
            "*", "double(n_examples) AS weight", "1L AS n_clients"
        )
    means = array_of(
        f"sum(weight * get(params, start + {offset})) / sum(weight)"
        for offset in range(_PARAMS_PER_CHUNK)
    )
    return (
        updates.selectExpr(
            *by,
            "params",
            "n_examples",
            "weight",
            "n_clients",
            f"explode(sequence(0, size(params) - 1, {_PARAMS_PER_CHUNK})) AS start",
        )
        .groupBy(*by, "start")
        .agg(
            *aliased_columns(
                params=f"slice({means}, 1, max(size(params)) - start)",
                n_clients="sum(n_clients)",
                n_examples="IF(count(n_examples) = count(*), try_sum(n_examples), NULL)",
                weight="sum(weight)",
            )
        )
    )


def merge_param_chunks(chunks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Concatenate each group's chunks into one vector. A group holds at most one model."""
    return chunks.groupBy(*by).agg(
        *aliased_columns(
            params="flatten(sort_array(collect_list(struct(start, params))).params)",
            n_clients="max(n_clients)",
            n_examples="max(n_examples)",
            weight="max(weight)",
        )
    )


def federated_average(updates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's mean ``params`` with its ``n_clients``, ``n_examples`` and ``weight``."""
    return merge_param_chunks(average_param_chunks(updates, by), by)


def collect_averages(updates: DataFrame, key: str) -> dict[int, ModelAverage]:
    """Collect the average per ``key`` to the driver. Meant for a training loop's few models."""
    chunks = sorted(average_param_chunks(updates, [key]).collect())
    chunks_by_model = {
        model_id: list(group) for model_id, group in groupby(chunks, itemgetter(key))
    }
    return {
        model_id: ModelAverage(
            np.concatenate([chunk.params for chunk in group]), group[0].n_examples
        )
        for model_id, group in chunks_by_model.items()
    }


def with_divergence(updates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each update's ``weight``, L2 ``distance`` and ``cosine`` relative to its group average.

    ``updates`` is scanned twice, so it should be materialized or checkpointed.
    """
    averages = federated_average(updates, by).selectExpr(
        *by,
        "params AS average",
        f"{_l2_norm_sql('params')} AS average_length",
        "n_examples AS total",
    )
    difference = "zip_with(params, average, (own, mean) -> own - mean)"
    dot_product = _vector_sum_sql(
        "zip_with(params, average, (own, mean) -> own * mean)"
    )
    return lookup_join(updates, checkpoint(averages), by).selectExpr(
        "* EXCEPT (average, average_length, total)",
        "n_examples / total AS weight",
        f"{_l2_norm_sql(difference)} AS distance",
        f"try_divide({dot_product}, {_l2_norm_sql('params')} * average_length) AS cosine",
    )


def _vector_sum_sql(vector: str) -> str:
    return f"aggregate({vector}, 0D, (so_far, term) -> so_far + term)"


def _l2_norm_sql(vector: str) -> str:
    return (
        f"sqrt(aggregate({vector}, 0D, (so_far, term) -> so_far + double(term) * term))"
    )
