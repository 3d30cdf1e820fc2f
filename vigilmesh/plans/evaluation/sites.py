"""Per-site comparison of local and federated models."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import DEFAULT_SEED, DETECTOR_LAYERS
from vigilmesh.functions.classes import cross_entropy
from vigilmesh.functions.sql import aliased_columns
from vigilmesh.operators.averaging import collect_averages
from vigilmesh.operators.evaluation import evaluate_own_models
from vigilmesh.operators.network import Network
from vigilmesh.operators.scoring import score
from vigilmesh.operators.sharded_training import pack_shards
from vigilmesh.plans.training.jobs import train_sites
from vigilmesh.session import checkpoint, create_local_dataframe, new_scratch_dir
from vigilmesh.sources.models import save_run
from vigilmesh.sources.tables import write_table


def site_federation_gain(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compare each site's local model with the federated average on that site's test records.

    The local models are the same as in ``site_local_training``. A positive ``gain`` means that the
    shared model is more accurate for the site. The shared model is saved as the run ``shared``.
    """
    output = output or new_scratch_dir(spark, "site-gain")
    trained_df, feature_state, test_df = train_sites(spark, tables)
    local_models_df = checkpoint(
        trained_df.selectExpr("site_id AS client_id", "params", "n_examples")
    )
    average = collect_averages(
        local_models_df.selectExpr("*", "1 AS round_no"), "round_no"
    )[1]
    shared_network = Network(DETECTOR_LAYERS, average.params)
    save_run(spark, f"{output}/shared", feature_state, {1: shared_network})

    test_df = checkpoint(
        test_df.selectExpr(
            "site_id AS client_id", "record_id", "class_code", "features"
        )
    )
    agg_exprs = aliased_columns(
        n="count(*)",
        shared_accuracy="count_if(predicted = class_code) / count(*)",
        shared_loss=f"avg({cross_entropy('logits', 'class_code')})",
    )
    shared_metrics_df = checkpoint(
        score(test_df, shared_network).groupBy("client_id").agg(*agg_exprs)
    )
    if shared_metrics_df.isEmpty():
        local_metrics_df = create_local_dataframe(
            spark, [], "client_id bigint, accuracy double, loss double"
        )
    else:
        shards = pack_shards(test_df, shared_metrics_df, ["record_id"], DEFAULT_SEED)
        local_metrics_df = evaluate_own_models(shards, local_models_df, DETECTOR_LAYERS)

    local_summary_df = local_metrics_df.join(
        local_models_df.drop("params").hint("merge"), "client_id"
    )
    comparison_df = shared_metrics_df.join(
        local_summary_df.hint("merge"), "client_id", "left"
    ).selectExpr(
        "client_id AS site_id",
        "coalesce(n_examples, 0) AS n_train",
        "n AS n_test",
        "accuracy AS local_accuracy",
        "shared_accuracy",
        "loss AS local_loss",
        "shared_loss",
        "shared_accuracy - accuracy AS gain",
    )
    return write_table(comparison_df, f"{output}/site_comparison")
