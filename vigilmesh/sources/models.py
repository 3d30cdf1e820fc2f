"""Save and load networks and their fitted feature state.

A network is saved as a table with one row per parameter, so it can be queried with Spark.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import CLASSES, DETECTOR_LAYERS, FEATURES
from vigilmesh.errors import ModelError
from vigilmesh.functions.sql import aliased_columns
from vigilmesh.operators.features import FeatureState
from vigilmesh.operators.network import Network, tensor_sizes
from vigilmesh.operators.scaling import FeatureScale
from vigilmesh.operators.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from vigilmesh.session import run_concurrently
from vigilmesh.sources.files import glob_paths, read_json, write_json
from vigilmesh.sources.tables import SUCCESS_MARKER
from vigilmesh.sources.versioned import VersionedTable

PARAMETER_SCHEMA = "layer int, kind string, out_idx int, in_idx int, param double"

# Matches the order of ``Network.params``. Kind is descending so that "weight" precedes "bias".
_PARAMETER_ORDER = [
    ("layer", "ascending"),
    ("kind", "descending"),
    ("out_idx", "ascending"),
    ("in_idx", "ascending"),
]


def find_complete_rounds(
    params_df: DataFrame, layers: Sequence[int] = DETECTOR_LAYERS
) -> list[int]:
    """Return the fully written rounds of a parameter table, in ascending order."""
    counts_df = params_df.groupBy("round_no").count()
    return sorted(
        row[0]
        for row in counts_df.where(f"count >= {sum(tensor_sizes(layers))}").collect()
    )


def read_networks(
    params_df: DataFrame, rounds: Sequence[int], layers: Sequence[int] = DETECTOR_LAYERS
) -> dict[int, Network]:
    """Load one network per round from a parameter table. Tensors must match ``layers`` exactly."""
    if not rounds:
        raise ModelError("there is no saved model")
    layout = _parameter_layout(layers)
    filtered_df = params_df.where(f"round_no IN ({', '.join(map(str, rounds))})")
    # One extra row is enough to detect an invalid model, so collect no more than that.
    arrow_table = filtered_df.limit(len(rounds) * layout.num_rows + 1).toArrow()
    networks = {}
    for round_no in rounds:
        rows = arrow_table.filter(
            arrow_table["round_no"].to_numpy() == round_no
        ).sort_by(_PARAMETER_ORDER)
        if not rows.num_rows:
            raise ModelError(f"there is no saved model of round {round_no}")
        if not all(
            rows[f.name].cast(f.type).equals(layout[f.name]) for f in layout.schema
        ):
            raise ModelError(
                f"the model of round {round_no} has a missing, extra or misshapen tensor; "
                f"expected layers {'-'.join(map(str, layers))}"
            )
        params = rows["param"].to_numpy().astype(np.float64)
        if not np.isfinite(params).all():
            raise ModelError(
                f"the model of round {round_no} has parameters that are not finite"
            )
        networks[round_no] = Network(tuple(layers), params)
    return networks


class ModelStore:
    """Stores one global model per round. Overwriting a round takes effect only on commit."""

    def __init__(
        self, spark: SparkSession, folder: str, layers: Sequence[int] = DETECTOR_LAYERS
    ):
        self._spark = spark
        self._folder = folder
        self._layers = tuple(layers)

    @classmethod
    def of_run(cls, spark: SparkSession, run_dir: str) -> "ModelStore":
        """Open a run's store, taking layer sizes from its settings or else its bias tensors."""
        hidden_sizes = (read_json(spark, f"{run_dir}/settings.json") or {}).get(
            "hidden"
        )
        if hidden_sizes is None:
            biases_df = (
                cls(spark, f"{run_dir}/models").parameters().where("kind = 'bias'")
            )
            widths_df = biases_df.groupBy("layer").agg(
                *aliased_columns(width="count(DISTINCT out_idx)")
            )
            hidden_sizes = [row.width for row in sorted(widths_df.collect())[:-1]]
        return cls(
            spark, f"{run_dir}/models", (len(FEATURES), *hidden_sizes, len(CLASSES))
        )

    def rounds(self) -> list[int]:
        """Return the committed rounds in ascending order."""
        return sorted(self._current_folders())

    def save(self, round_no: int, network: Network) -> None:
        if network.layers != self._layers:
            raise ModelError(
                f"the store holds layers {self._layers}, not {network.layers}"
            )
        rows = _parameter_layout(self._layers).append_column(
            "param", pa.array(network.params)
        )
        table = VersionedTable(self._spark, f"{self._folder}/round_no={round_no}")
        table.write(self._spark.createDataFrame(rows).coalesce(1))

    def parameters(self, rounds: Sequence[int] | None = None) -> DataFrame:
        """Read the parameter rows of the given rounds (default: all), including ``round_no``."""
        round_paths = self._current_folders()
        rounds = sorted(round_paths) if rounds is None else rounds
        missing_rounds = [
            round_no for round_no in rounds if round_no not in round_paths
        ]
        if missing_rounds or not round_paths:
            detail = f" of round {missing_rounds[0]}" if missing_rounds else ""
            raise ModelError(f"there is no saved model{detail} in {self._folder}")
        reader = self._spark.read.schema(PARAMETER_SCHEMA).option(
            "basePath", self._folder
        )
        return reader.parquet(*(round_paths[round_no] for round_no in rounds)).drop(
            "version"
        )

    def tensors(self) -> DataFrame:
        """Validate all models, then return one row per round and tensor with shape and values."""
        self.load_rounds(self.rounds())
        params_expr = "sort_array(collect_list(struct(out_idx, in_idx, float(param) AS param))).param"
        return (
            self.parameters()
            .groupBy("round_no", "layer", "kind")
            .agg(
                *aliased_columns(
                    n_out="max(out_idx) + 1", n_in="max(in_idx) + 1", params=params_expr
                )
            )
        )

    def load(self, round_no: int) -> Network:
        return self.load_rounds([round_no])[round_no]

    def load_rounds(self, rounds: Sequence[int]) -> dict[int, Network]:
        return (
            read_networks(self.parameters(rounds), rounds, self._layers)
            if rounds
            else {}
        )

    def _current_folders(self) -> dict[int, str]:
        pattern = f"{self._folder}/round_no=*/version=*/{SUCCESS_MARKER}"
        round_versions = sorted(
            tuple(map(int, re.findall(r"/round_no=(\d+)/version=(\d+)/", path)[-1]))
            for path in glob_paths(self._spark, pattern)
        )
        return {
            r: f"{self._folder}/round_no={r}/version={version}"
            for r, version in round_versions
        }


def save_state(spark: SparkSession, state: FeatureState, folder: str) -> None:
    """Save the vocabularies as a table, then the scaler and class list as ``state.json``."""
    vocabulary_table = VersionedTable(spark, f"{folder}/vocabularies")
    document = {
        "vocabulary_version": vocabulary_table.write(state.vocabulary.to_table(spark)),
        "text_features": state.vocabulary.columns,
        "scaler": [scale._asdict() for scale in state.scales],
        "classes": state.classes,
    }
    write_json(spark, f"{folder}/state.json", document)


def load_state(spark: SparkSession, folder: str) -> FeatureState:
    """Load the state written by ``save_state``, using the vocabulary version it was fitted on."""
    document = read_json(spark, f"{folder}/state.json")
    if document is None:
        raise ModelError(f"there is no fitted state in {folder}")
    vocabulary_table = VersionedTable(
        spark, f"{folder}/vocabularies", VOCABULARY_SCHEMA
    )
    vocabulary_df = vocabulary_table.read([document["vocabulary_version"]])
    return FeatureState(
        Vocabulary.from_table(vocabulary_df, document["text_features"]),
        tuple(FeatureScale(**scale) for scale in document["scaler"]),
        tuple(document["classes"]),
    )


def save_run(
    spark: SparkSession,
    folder: str,
    state: FeatureState,
    networks: Mapping[int, Network],
) -> None:
    """Save the feature state and per-round networks in the directory layout of a training run."""
    save_tasks = (
        partial(
            ModelStore(spark, f"{folder}/models", network.layers).save,
            round_no,
            network,
        )
        for round_no, network in networks.items()
    )
    run_concurrently(
        spark, partial(save_state, spark, state, f"{folder}/state"), *save_tasks
    )


def load_run(
    spark: SparkSession, folder: str, rounds: Sequence[int] | None = None
) -> tuple[FeatureState, dict[int, Network]]:
    """Load a run's feature state and the networks of the given rounds (default: all).

    Raises ``ModelError`` if the state or a model is missing.
    """

    def load_networks() -> dict[int, Network]:
        store = ModelStore.of_run(spark, folder)
        if not (rounds_to_load := rounds or store.rounds()):
            raise ModelError(f"there is no saved model in {folder}")
        return store.load_rounds(rounds_to_load)

    return tuple(
        run_concurrently(
            spark, partial(load_state, spark, f"{folder}/state"), load_networks
        )
    )


def _parameter_layout(layers: Sequence[int]) -> pa.Table:
    """Return the layer, kind and indices of every parameter, in ``Network.params`` order."""
    tensors = []
    for layer, (n_in, n_out) in enumerate(pairwise(layers), start=1):
        for kind, width in (("weight", n_in), ("bias", 1)):
            out_idx, in_idx = np.indices((n_out, width), dtype=np.int32).reshape(2, -1)
            columns = {
                "layer": np.full_like(in_idx, layer),
                "kind": [kind] * len(in_idx),
            }
            tensors.append(pa.table({**columns, "out_idx": out_idx, "in_idx": in_idx}))
    return pa.concat_tables(tensors)
