"""Federated training jobs for different client partitioning strategies, and their baselines."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import CLIENT_CLASSES, DETECTOR_LAYERS, FINAL_ROUND, LINEAR_LAYERS
from vigilmesh.errors import ModelError
from vigilmesh.functions.classes import predicted_class, softmax
from vigilmesh.functions.sql import array_of, split_array
from vigilmesh.operators.features import FeatureState
from vigilmesh.operators.full_batch_training import train_full_batch, train_pooled
from vigilmesh.operators.metrics import inverse_frequency_weights
from vigilmesh.operators.network import SgdConfig, Network, tensor_sizes
from vigilmesh.operators.scoring import score_models
from vigilmesh.operators.sequential_training import train_sequentially
from vigilmesh.operators.splits import partition_by_class, partition_uniformly
from vigilmesh.plans.inputs import (
    load_scoring_inputs,
    load_saved_networks,
    read_valid_connections,
)
from vigilmesh.plans.preparation.jobs import prepare_connections
from vigilmesh.plans.training.run import (
    PooledSettings,
    TrainingRun,
    TrainingSettings,
    batched_test_set,
)
from vigilmesh.session import new_scratch_dir
from vigilmesh.sources.models import ModelStore, find_complete_rounds, save_state
from vigilmesh.sources.tables import read_table, write_table

DEFAULT_TRAINING_SETTINGS = TrainingSettings()
FIVE_ROUND_SETTINGS = TrainingSettings(rounds=5)
DEFAULT_POOLED_SETTINGS = PooledSettings()


def federated_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train the detector on three label-skewed clients and return test predictions per round.

    In each round, every client trains from the global model and the results are averaged, weighted
    by record count. Each round's model and evaluation are saved to ``output``, from which an
    interrupted run resumes. Results are deterministic for a given seed.
    """
    run, train_df, test_df = _init_training_run(
        spark, tables, output, settings, "label_skew"
    )
    networks = run.train(partition_by_class(train_df), test_df)
    predictions = _predict_all_rounds(
        test_df, {r: network for r, network in networks.items() if r > 0}
    )
    return predictions.selectExpr("round_no", "record_id", "actual", "predicted")


def client_epoch_losses(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return each label-skewed client's training loss per round and epoch.

    Training is skipped if ``output`` already contains a completed ``federated_training`` run.
    """
    run, train_df, test_df = _init_training_run(
        spark, tables, output, settings, "label_skew"
    )
    run.train(partition_by_class(train_df), test_df)
    return run.epoch_losses()


def federated_training_resume(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = FIVE_ROUND_SETTINGS,
) -> DataFrame:
    """Resume an interrupted label-skew run from the rounds saved in ``model_params``.

    Returns test predictions for the last complete saved round, flagged as ``restored``, and for
    every later round.
    """
    saved_rounds = find_complete_rounds(
        read_table(spark, tables, "model_params"), settings.layers
    )
    saved_rounds = [
        round_no for round_no in saved_rounds if round_no <= settings.rounds
    ]
    if not saved_rounds:
        raise ModelError("there is no completely saved round to resume from")
    run, train_df, test_df = _init_training_run(
        spark, tables, output, settings, "label_skew"
    )
    saved_networks = load_saved_networks(spark, tables, saved_rounds)
    networks = run.train(partition_by_class(train_df), test_df, starts=saved_networks)
    predictions = _predict_all_rounds(
        test_df, {r: n for r, n in networks.items() if r >= saved_rounds[-1]}
    )
    return predictions.selectExpr(
        "round_no",
        "record_id",
        f"round_no = {saved_rounds[-1]} AS restored",
        "actual",
        "predicted",
    )


def federated_training_uniform(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train on three random, disjoint client partitions to measure the impact of label skew.

    Otherwise this behaves like ``federated_training``. Returns the last round's test predictions.
    """
    run, train_df, test_df = _init_training_run(
        spark, tables, output, settings, "uniform"
    )
    clients_df = partition_uniformly(train_df, ["record_id"], seed=settings.seed)
    networks = run.train(clients_df, test_df)
    return _predict_final_round(test_df, networks).selectExpr(
        "record_id", "actual", "predicted"
    )


def rare_attack_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Train on uniform clients with inverse-frequency class weights to detect rare attacks.

    Without weighting, the few r2l and u2r records barely affect the model. Weights are computed
    over the full training set rather than per client. Returns the last round's test predictions.
    """
    run, train_df, test_df = _init_training_run(
        spark, tables, output, settings, "uniform_weighted"
    )
    weights = tuple(
        row.weight or 0.0
        for row in sorted(inverse_frequency_weights(train_df).collect())
    )
    clients_df = partition_uniformly(train_df, ["record_id"], seed=settings.seed)
    networks = run.train(clients_df, test_df, class_weights=weights)
    return _predict_final_round(test_df, networks).selectExpr(
        "record_id", "actual", "predicted"
    )


def federated_site_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Fine-tune the final saved model in a new run with one client per site.

    Each site trains only on its own records, whether it has a single record or a third of the
    dataset. Returns the last round's test predictions with their site IDs.
    """
    initial_network = load_saved_networks(spark, tables, [FINAL_ROUND])[FINAL_ROUND]
    run, train_df, test_df = _init_training_run(
        spark, tables, output, settings, "sites"
    )
    clients_df = train_df.selectExpr("*", "site_id AS client_id")
    networks = run.train(clients_df, test_df, starts={0: initial_network}, reporting=())
    return _predict_final_round(test_df, networks).selectExpr(
        "record_id", "site_id", "actual", "predicted"
    )


def centralized_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: PooledSettings = DEFAULT_POOLED_SETTINGS,
) -> DataFrame:
    """Train a centralized baseline on the pooled records and return test class probabilities.

    A single model is trained, with each task summing the gradients of its records at every step.
    The model is saved as round 1 of the run.
    """
    run, train_df, test_df = _init_training_run(
        spark, tables, output, settings, "pooled"
    )
    networks = run.models.load_rounds(run.models.rounds())
    if not networks:
        initial_network = Network.random(settings.layers, settings.seed)
        networks = {
            1: train_pooled(
                train_df, initial_network, settings.steps, settings.learning_rate
            )
        }
        run.models.save(1, networks[1])
    run.report(networks, batched_test_set(test_df), reporting=[0])
    scored_df = _predict_final_round(test_df, networks).selectExpr(
        "record_id", "actual", f"{softmax('logits')} AS probabilities"
    )
    return scored_df.selectExpr(
        "record_id",
        "actual",
        f"{predicted_class('probabilities')} AS predicted",
        "probabilities",
    )


def federated_linear_training(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    rounds: int = 3,
    steps: int = 3,
) -> DataFrame:
    """Train the linear detector on the label-skewed clients with full-batch gradient descent.

    The result is independent of seed, row order and sharding. Returns the saved parameters for
    every round.
    """
    output = output or new_scratch_dir(spark, "linear-training")
    records = read_valid_connections(spark, tables)
    state = FeatureState.fit(records)
    save_state(spark, state, f"{output}/state")
    store = ModelStore(spark, f"{output}/models", LINEAR_LAYERS)
    train_df = state.transform(records.where("NOT is_test"))
    initial_network = Network.zeros(LINEAR_LAYERS)
    sgd_config = SgdConfig(epochs=steps)
    networks = train_full_batch(
        train_df, CLIENT_CLASSES, initial_network, sgd_config, rounds
    )
    for round_no, network in enumerate(networks, start=1):
        store.save(round_no, network)
    parameters = store.parameters(range(1, rounds + 1))
    return parameters.selectExpr("round_no", "kind", "out_idx", "in_idx", "param")


def site_local_training(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train one network per site from the saved initial model and write each site's update.

    Training uses no seed or sharding, so a site can reproduce its update exactly. Returns one row
    per site and tensor.
    """
    output = output or new_scratch_dir(spark, "site-updates")
    site_models, *_ = train_sites(spark, tables)
    updates = write_table(site_models.drop("losses"), f"{output}/site_updates")
    tensor_keys = product(range(1, len(DETECTOR_LAYERS)), ("weight", "bias"))
    slices = split_array("params", tensor_sizes(DETECTOR_LAYERS))
    tensors = array_of(
        f"struct({layer} AS layer, '{kind}' AS kind, {values} AS params)"
        for (layer, kind), values in zip(tensor_keys, slices)
    )
    return updates.selectExpr("site_id", f"inline({tensors})", "n_examples")


def site_epoch_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each site's summed batch loss per epoch of ``site_local_training``.

    A loss that does not decrease across epochs indicates that training is failing at that site.
    Divide by ``n_batches`` to compare sites of different sizes.
    """
    site_models, *_ = train_sites(spark, tables)
    return site_models.selectExpr(
        "*", "posexplode(losses) AS (passed, loss)"
    ).selectExpr(
        "site_id",
        "passed + 1 AS epoch",
        "n_examples",
        f"ceil(n_examples / {SgdConfig.batch_size}) AS n_batches",
        "loss",
    )


def _init_training_run(
    spark: SparkSession,
    tables: str,
    output: str | None,
    settings: TrainingSettings | PooledSettings,
    strategy: str,
) -> tuple[TrainingRun, DataFrame, DataFrame]:
    """Create a run over the connection records and return it with the train and test sets."""
    output = output or new_scratch_dir(spark, "training")
    run = TrainingRun(
        spark, output, settings, strategy, [f"{tables.rstrip('/')}/connections"]
    )
    prepared_df = run.prepared(partial(prepare_connections, spark, tables))
    return run, prepared_df.where("NOT is_test"), prepared_df.where("is_test")


def _predict_all_rounds(test_df: DataFrame, networks: dict[int, Network]) -> DataFrame:
    return score_models(test_df.withColumnRenamed("class_code", "actual"), networks)


def _predict_final_round(test_df: DataFrame, networks: dict[int, Network]) -> DataFrame:
    return _predict_all_rounds(test_df, {max(networks): networks[max(networks)]})


def train_sites(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, FeatureState, DataFrame]:
    """Train one model per site; return the models, shared feature state and prepared test set."""
    records, state, networks = load_scoring_inputs(spark, tables, [0])
    train_df = state.transform(records.where("NOT is_test"))
    site_models = train_sequentially(
        train_df, "site_id", "record_id", networks[0], SgdConfig()
    )
    test_df = state.transform(records.where("is_test"))
    return site_models.withColumnRenamed("client_id", "site_id"), state, test_df
