"""Validate, deduplicate and aggregate client messages: parameter updates and test reports.

Messages can be duplicated, arrive late or be resent as a new version. For each run, round and
client, only the message with the highest ID is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigilmesh.domain import ARCHITECTURES
from vigilmesh.functions.numbers import all_finite, finite_or_null, is_finite
from vigilmesh.functions.sql import (
    array_of,
    evaluate_once,
    split_array,
    case_when,
    literal,
    aliased_columns,
)
from vigilmesh.operators.averaging import average_param_chunks, merge_param_chunks
from vigilmesh.operators.network import tensor_sizes
from vigilmesh.operators.ordering import get_latest_records

ROUND_KEY = ("run_id", "round_no")
SENDER_KEY = (*ROUND_KEY, "client_id")
MODEL_KEY = (*ROUND_KEY, "arch")

GLOBAL_MODEL_SCHEMA = (
    "run_id bigint, round_no int, models array<struct<"
    "arch string, tensors array<array<double>>, n_clients bigint, n_examples bigint>>"
)
ROUND_METRICS_SCHEMA = (
    "run_id bigint, round_no int, n_clients bigint, n_accuracies bigint, accuracy double, "
    "loss double"
)

_TENSOR_SIZES = {arch: tensor_sizes(layers) for arch, layers in ARCHITECTURES.items()}


def with_update_error(updates: DataFrame) -> DataFrame:
    """Add ``fault``, the first validation error that excludes an update, or null if it is valid."""
    shape_checks = (
        f"arch = {literal(arch)} AND {_has_tensor_sizes(sizes)}"
        for arch, sizes in _TENSOR_SIZES.items()
    )
    non_finite_checks = (
        f"size(tensors) > {i} AND NOT {all_finite(f'get(tensors, {i})')}"
        for i in range(max(map(len, _TENSOR_SIZES.values())))
    )
    error_expr = case_when(
        {
            "bad_arch": f"arch IS NULL OR NOT array_contains({literal(list(ARCHITECTURES))}, arch)",
            "bad_shape": f"NOT ({' OR '.join(shape_checks)})",
            "bad_value": " OR ".join(non_finite_checks),
            "bad_count": "coalesce(n_examples, 0) <= 0",
        }
    )
    return updates.selectExpr("*", f"{evaluate_once(error_expr)} AS fault")


def get_latest_updates(valid_updates: DataFrame) -> DataFrame:
    """Return each client's latest valid update per round, with tensors flattened to ``params``."""
    flattened = valid_updates.selectExpr(
        *SENDER_KEY, "update_id", "arch", "n_examples", "flatten(tensors) AS params"
    )
    return get_latest_records(flattened, SENDER_KEY, ["update_id"])


def aggregate_global_models(latest_updates: DataFrame) -> DataFrame:
    """Average the latest updates into one row per round, with a ``models`` entry per architecture.

    Using one row per round means an upsert also removes architectures that are no longer in use.
    """
    cases = " ".join(
        f"WHEN {literal(arch)} THEN {array_of(split_array('params', sizes))}"
        for arch, sizes in _TENSOR_SIZES.items()
    )
    model = f"struct(arch, CASE arch {cases} END AS tensors, n_clients, n_examples)"
    chunks = average_param_chunks(latest_updates, MODEL_KEY).repartition(*ROUND_KEY)
    averages = merge_param_chunks(chunks, MODEL_KEY)
    return averages.groupBy(*ROUND_KEY).agg(
        *aliased_columns(models=f"collect_list({model})")
    )


def explode_model_tensors(global_models: DataFrame) -> DataFrame:
    """Explode ``aggregate_global_models`` output into ``params`` per model and ``tensor_no``."""
    return global_models.selectExpr(*ROUND_KEY, "inline(models)").selectExpr(
        *MODEL_KEY,
        "posexplode(tensors) AS (tensor_no, params)",
        "n_clients",
        "n_examples",
    )


def compute_round_metrics(reports: DataFrame) -> DataFrame:
    """Compute unweighted mean accuracy and test-example-weighted loss per run and round."""
    return metrics_from_sums(aggregate_report_sums(reports, ROUND_KEY))


def aggregate_report_sums(reports: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute partial metric sums from the latest reports, per round or subset of its clients."""
    accuracy = finite_or_null("accuracy")
    weight = f"IF(n_examples > 0 AND {is_finite('loss')}, double(n_examples), NULL)"
    sums = aliased_columns(
        n_clients="count(*)",
        n_accuracies=f"count({accuracy})",
        accuracies=f"sum({accuracy})",
        losses=f"sum({weight} * loss)",
        weight=f"sum({weight})",
    )
    return (
        get_latest_records(reports, SENDER_KEY, ["report_id"]).groupBy(*by).agg(*sums)
    )


def metrics_from_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*ROUND_KEY).agg(
        *aliased_columns(
            n_clients="sum(n_clients)",
            n_accuracies="sum(n_accuracies)",
            accuracy="try_divide(sum(accuracies), sum(n_accuracies))",
            loss="sum(losses) / sum(weight)",
        )
    )


def _has_tensor_sizes(sizes: list[int]) -> str:
    """Return SQL checking that ``tensors`` has exactly these sizes. Null arrays yield false."""
    size_checks = [
        f"array_size(get(tensors, {i})) <=> {size}" for i, size in enumerate(sizes)
    ]
    return " AND ".join([f"array_size(tensors) <=> {len(sizes)}", *size_checks])
