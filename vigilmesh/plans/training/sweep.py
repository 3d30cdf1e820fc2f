"""Hyperparameter sweep over federated training configurations, with minimal Spark overhead.

Records are prepared once and sharded once per partitioning strategy. Each round is a single job
in which every shard trains all candidates, and one pass over the test set evaluates all models.
A shorter run is a prefix of a longer one, so varying the number of rounds adds no cost.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from vigilmesh.domain import RARE_CLASSES
from vigilmesh.errors import InputError
from vigilmesh.functions.classes import N_CLASSES, f1_score, row_total
from vigilmesh.operators.metrics import build_confusion_matrices, with_accuracy
from vigilmesh.operators.network import Network
from vigilmesh.operators.scoring import score_models
from vigilmesh.operators.sharded_training import (
    average_shards,
    pack_shards,
    train_shards,
)
from vigilmesh.operators.splits import (
    partition_by_class,
    partition_summary,
    partition_uniformly,
)
from vigilmesh.plans.preparation.jobs import prepare_connections
from vigilmesh.plans.training.jobs import DEFAULT_TRAINING_SETTINGS
from vigilmesh.plans.training.run import TrainingSettings
from vigilmesh.session import (
    checkpoint,
    create_local_dataframe,
    new_scratch_dir,
    run_concurrently,
)
from vigilmesh.sources.tables import write_table

_ROW_ID = ("record_id",)
_PARTITION_STRATEGIES = {
    "label_skew": lambda train_df, seed: partition_by_class(train_df),
    "uniform": lambda train_df, seed: partition_uniformly(train_df, _ROW_ID, seed=seed),
}
_SETTINGS_SCHEMA = "model int, assignment string, rounds int, epochs int, learning_rate double, layers string"


def federated_settings_sweep(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Vary one hyperparameter at a time and rank the models by accuracy and rare-attack recall."""
    output = output or new_scratch_dir(spark, "sweep")
    variants = [
        settings,
        replace(settings, epochs=1),
        replace(settings, learning_rate=2 * settings.learning_rate),
        replace(settings, hidden=(16,)),
    ]
    candidates = list(product(_PARTITION_STRATEGIES, dict.fromkeys(variants)))
    ranking = compare_federations(
        prepare_connections(spark, tables, output), candidates
    )
    return write_table(ranking, f"{output}/ranking")


def compare_federations(
    prepared_df: DataFrame, candidates: Sequence[tuple[str, TrainingSettings]]
) -> DataFrame:
    """Train each (partitioning strategy, settings) pair; return one ranked row per pair and round.

    All candidates must use the same seed and shard size because they reuse the same shards.
    """
    spark = prepared_df.sparkSession
    shard_configs = {(settings.seed, settings.shard_rows) for _, settings in candidates}
    if len(shard_configs) != 1:
        raise InputError("the candidates must share one seed and one shard size")
    ((seed, shard_rows),) = shard_configs

    def build_shards(strategy: str) -> DataFrame:
        clients_df = _PARTITION_STRATEGIES[strategy](
            prepared_df.where("NOT is_test"), seed
        )
        client_sizes = checkpoint(partition_summary(clients_df))
        return pack_shards(clients_df, client_sizes, _ROW_ID, seed, shard_rows)

    strategies = sorted({strategy for strategy, _ in candidates})
    shards = dict(
        zip(
            strategies,
            run_concurrently(spark, *(partial(build_shards, s) for s in strategies)),
        )
    )
    current_networks = [
        Network.random(settings.layers, seed) for _, settings in candidates
    ]
    trained_networks, metadata_rows = {}, []
    for round_no in range(1, max(settings.rounds for _, settings in candidates) + 1):
        updates = []
        for strategy, shards_df in shards.items():
            models = {
                index: (current_networks[index], settings.descent())
                for index, (candidate_strategy, settings) in enumerate(candidates)
                if candidate_strategy == strategy and round_no <= settings.rounds
            }
            updates += (
                [train_shards(shards_df, models, seed, round_no)] if models else []
            )
        for index, params in average_shards(
            reduce(DataFrame.unionByName, updates)
        ).items():
            strategy, settings = candidates[index]
            model_id = len(trained_networks)
            trained_networks[model_id] = current_networks[index] = Network(
                settings.layers, params
            )
            layers = "-".join(map(str, settings.layers))
            metadata_rows.append(
                (
                    model_id,
                    strategy,
                    round_no,
                    settings.epochs,
                    settings.learning_rate,
                    layers,
                )
            )
    test_df = prepared_df.where("is_test").selectExpr(
        "class_code AS actual", "features"
    )
    metrics_df = with_accuracy(
        build_confusion_matrices(
            score_models(test_df, trained_networks, "model"), ["model"]
        )
    )
    metadata_df = broadcast(
        create_local_dataframe(spark, metadata_rows, _SETTINGS_SCHEMA)
    )
    return _rank_models(metadata_df.join(metrics_df, "model"))


def _rank_models(metrics_df: DataFrame) -> DataFrame:
    """Rank the trained models. The input is small, with one row per candidate and round."""
    rare_true_positives = " + ".join(f"matrix[{code}][{code}]" for code in RARE_CLASSES)
    rare_support = " + ".join(row_total("matrix", code) for code in RARE_CLASSES)
    f1_sum = " + ".join(f1_score("matrix", code) for code in range(N_CLASSES))
    return metrics_df.selectExpr(
        "* EXCEPT (matrix, n, n_correct, class_accuracy)",
        "n AS n_test",
        f"try_divide({rare_true_positives}, {rare_support}) AS rare_recall",
        f"({f1_sum}) / {N_CLASSES} AS macro_f1",
    ).selectExpr(
        "* EXCEPT (model)",
        "row_number() OVER (ORDER BY accuracy DESC, rare_recall DESC, model) AS accuracy_rank",
        "row_number() OVER (ORDER BY rare_recall DESC, accuracy DESC, model) AS rare_recall_rank",
    )
