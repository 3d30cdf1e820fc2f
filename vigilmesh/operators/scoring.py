"""Batch inference on DataFrames. Only the feature vector is sent to Python, in Arrow batches."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType

from vigilmesh.domain import CLASSES
from vigilmesh.functions.classes import class_name, predicted_class
from vigilmesh.functions.sql import array_of
from vigilmesh.operators.network import Network, as_matrix

# Score in fixed-size blocks that fill every BLAS tile. This makes floating-point rounding
# independent of a record's position in the batch, so identical records get identical logits.
_BLOCK_ROWS = 768


def predict_logits(network: Network, features_col: str = "features") -> Column:
    """Return the network's logits for a column of non-null feature vectors."""

    def network_logits(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        padded = np.pad(matrix, ((0, -len(matrix) % _BLOCK_ROWS), (0, 0)))
        blocks = np.split(padded, len(padded) // _BLOCK_ROWS)
        logits = np.concatenate([network.logits(block) for block in blocks])[
            : len(matrix)
        ]
        offsets = np.arange(0, logits.size + 1, logits.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, logits.ravel())

    return arrow_udf(network_logits, ArrayType(DoubleType()))(features_col)


def score(
    df: DataFrame, network: Network, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Add ``logits``, the ``predicted`` class code and its name, ``predicted_label``."""
    predicted = predicted_class("logits")
    return df.withColumn("logits", predict_logits(network)).selectExpr(
        "*",
        f"{predicted} AS predicted",
        f"{class_name(predicted, classes)} AS predicted_label",
    )


def with_logits_per_model(df: DataFrame, networks: Mapping[int, Network]) -> DataFrame:
    """Replace ``features`` with one ``logits_<key>`` column per network, in a single pass."""
    logit_columns = {
        f"logits_{key}": predict_logits(network) for key, network in networks.items()
    }
    return df.withColumns(logit_columns).drop("features")


def score_models(
    df: DataFrame, networks: Mapping[int, Network], key_col: str = "round_no"
) -> DataFrame:
    """Return one row per input row and network, with its ``logits`` and ``predicted`` class."""
    model_keys = list(networks)
    wide_df = with_logits_per_model(df, dict(enumerate(networks.values())))
    model_structs = array_of(
        f"struct({k} AS model, logits_{i} AS logits)" for i, k in enumerate(model_keys)
    )
    logit_columns = ", ".join(f"logits_{i}" for i in range(len(model_keys)))
    long_df = wide_df.selectExpr(
        f"* EXCEPT ({logit_columns})", f"inline({model_structs}) AS ({key_col}, logits)"
    )
    return long_df.selectExpr("*", f"{predicted_class('logits')} AS predicted")
