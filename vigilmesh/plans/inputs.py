"""Input table readers shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import FINAL_ROUND
from vigilmesh.operators.features import FeatureState
from vigilmesh.operators.lookups import Lookup
from vigilmesh.operators.network import Network
from vigilmesh.operators.taxonomy import filter_valid_records
from vigilmesh.session import run_concurrently
from vigilmesh.sources.models import load_run, read_networks
from vigilmesh.sources.tables import read_table


def read_taxonomy(spark: SparkSession, tables: str) -> Lookup:
    return Lookup.from_table(read_table(spark, tables, "attack_taxonomy"))


def read_valid_connections(spark: SparkSession, tables: str) -> DataFrame:
    """Read the connection records with complete features and a known label, and add their class."""
    return filter_valid_records(
        read_table(spark, tables, "connections"), read_taxonomy(spark, tables)
    )


def read_training_connections(spark: SparkSession, tables: str) -> DataFrame:
    return read_valid_connections(spark, tables).where("NOT is_test")


def load_saved_networks(
    spark: SparkSession, tables: str, rounds: Sequence[int] | None = None
) -> dict[int, Network]:
    """Load the global models for ``rounds`` (default: all) from ``model_params``, validating shapes."""
    params_df = read_table(spark, tables, "model_params")
    if rounds is None:
        rounds = sorted(
            row[0] for row in params_df.selectExpr("round_no").distinct().collect()
        )
    return read_networks(params_df, rounds)


def load_scoring_inputs(
    spark: SparkSession,
    tables: str,
    rounds: Sequence[int] | None = None,
    model: str | None = None,
) -> tuple[DataFrame, FeatureState, dict[int, Network]]:
    """Load the valid records, feature state and saved models needed for scoring.

    ``model`` is a training run directory containing both the feature state and the models. If it is
    omitted, the models are read from ``model_params`` and the state is fitted on the records.
    """
    if model:
        return read_valid_connections(spark, tables), *load_run(spark, model, rounds)

    def read_and_fit() -> tuple[DataFrame, FeatureState]:
        records_df = read_valid_connections(spark, tables)
        return records_df, FeatureState.fit(records_df)

    records_and_state, networks = run_concurrently(
        spark, read_and_fit, lambda: load_saved_networks(spark, tables, rounds)
    )
    return *records_and_state, networks


def load_final_scoring_inputs(
    spark: SparkSession, tables: str, model: str | None = None
) -> tuple[DataFrame, FeatureState, Network]:
    rounds = None if model else [FINAL_ROUND]
    records_df, feature_state, networks = load_scoring_inputs(
        spark, tables, rounds, model
    )
    return records_df, feature_state, networks[max(networks)]
