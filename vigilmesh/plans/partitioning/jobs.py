"""Jobs that partition training records across clients and measure label skew."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import CLIENT_CLASSES, DEFAULT_SEED
from vigilmesh.functions.classes import N_CLASSES
from vigilmesh.functions.sql import literal
from vigilmesh.operators.splits import (
    assign_batches,
    client_records,
    partition_by_class,
    partition_by_position,
    partition_summary,
)
from vigilmesh.plans.inputs import read_training_connections
from vigilmesh.session import checkpoint, create_local_dataframe, new_scratch_dir
from vigilmesh.sources.tables import write_table


def label_skew_partition(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    client_id: int | None = None,
) -> DataFrame:
    """Write the training records for three clients with overlapping classes, one partition each.

    Returns the record assignments for all clients, or only for ``client_id`` if given.
    """
    output = output or new_scratch_dir(spark, "clients")
    assignments = partition_by_class(
        read_training_connections(spark, tables).drop("is_test", "difficulty")
    )
    written = write_table(
        assignments, f"{output}/client_records", partition_by=["client_id"]
    )
    selected = written if client_id is None else client_records(written, client_id)
    return selected.selectExpr("client_id", "record_id", "class_code")


def uniform_partition(
    spark: SparkSession, tables: str, clients: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Shuffle the training records once and split them into disjoint, near-equal partitions.

    All clients see the same class distribution, giving an IID baseline to compare with label skew.
    ``pos`` is the record's position in the seeded order.
    """
    records = checkpoint(
        read_training_connections(spark, tables).selectExpr("record_id", "category")
    )
    assignments = partition_by_position(records, ["record_id"], clients, seed)
    return assignments.withColumnRenamed("position", "pos")


def client_partition_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return each label-skew client's record count, classes and federated averaging weight.

    Shows how little weight the client with the rare attacks gets. A record is counted for every
    client that is assigned its class.
    """
    assignments = partition_by_class(
        read_training_connections(spark, tables).selectExpr("class_code")
    )
    # Placeholder rows have a null class, so they keep empty clients in the result without being counted.
    placeholders = create_local_dataframe(
        spark, [(client,) for client in CLIENT_CLASSES], "client_id int"
    )
    summary = partition_summary(
        assignments.unionByName(placeholders, allowMissingColumns=True)
    )
    clients = summary.selectExpr(
        "collect_list(struct(*)) AS clients", "sum(n) AS total"
    )
    return clients.selectExpr("inline(clients)", "total").selectExpr(
        "* EXCEPT (total)", "try_divide(n, total) AS weight"
    )


def shuffled_training_batches(
    spark: SparkSession, tables: str, epochs: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split each label-skew client's records into mini-batches, reshuffled every epoch.

    Returns a reproducible schedule with one row per client, epoch and record. The batch size is 32;
    the last batch of an epoch may be smaller.
    """
    records = checkpoint(
        read_training_connections(spark, tables).selectExpr("record_id", "class_code")
    )
    epoch_records = partition_by_class(records).selectExpr(
        "client_id", f"explode(sequence(1, {epochs}, 1)) AS epoch", "record_id"
    )
    return assign_batches(
        epoch_records, ["record_id"], by=["client_id", "epoch"], seed=seed
    )


def site_label_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the total variation distance between per-site and global class distributions.

    The distance ranges from 0 to 1. Sites with both a large distance and a large weight will bias a
    federated model towards their own traffic.
    """
    sites = checkpoint(
        partition_summary(read_training_connections(spark, tables), by=["site_id"])
    )
    class_codes = range(N_CLASSES)
    global_counts = sites.selectExpr(
        *(f"coalesce(sum(class_counts[{c}]), 0)" for c in class_codes)
    ).first()
    total = max(sum(global_counts), 1)
    abs_diffs = (
        f"abs(class_counts[{c}] / n - {literal(global_counts[c] / total)})"
        for c in class_codes
    )
    return sites.selectExpr(
        "site_id",
        "n",
        "class_counts",
        f"n / {total} AS weight",
        f"({' + '.join(abs_diffs)}) / 2 AS distance",
    )
