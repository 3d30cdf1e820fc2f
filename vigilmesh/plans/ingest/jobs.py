"""Ingestion of train and test files. An invalid line rejects its whole file, but no other files."""

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.errors import MAX_LABELS_IN_MESSAGE, UnmappedLabelsError
from vigilmesh.operators.lookups import Lookup, make_deduplicator
from vigilmesh.operators.record_lines import (
    validate_delivery_lines,
    summarize_delivery_validation,
    split_lines_by_acceptance,
    split_lines,
    select_typed_records,
)
from vigilmesh.operators.taxonomy import STANDARD_TAXONOMY, with_category
from vigilmesh.plans.inputs import read_taxonomy
from vigilmesh.session import checkpoint, new_scratch_dir, run_concurrently
from vigilmesh.sources.deliveries import DeliveryStore
from vigilmesh.sources.tables import read_table, write_table
from vigilmesh.sources.text_files import read_connection_files

_LINE_COLUMNS = ("file_id", "line_no", "is_test")


def load_connection_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the valid files in ``connection_lines`` as typed records with attack categories.

    Records are partitioned by ``is_test``, and the invalid lines of rejected files are quarantined.
    Reloading a file into the same output replaces it.
    """
    store = record_store(spark, output or new_scratch_dir(spark, "connection-records"))
    load_lines(
        read_table(spark, tables, "connection_lines"),
        read_taxonomy(spark, tables),
        store,
    )
    return read_stored_records(store)


def load_connection_folders(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Load two directories of headerless 43-field files; see ``load_connection_files``."""
    store = record_store(spark, output)
    load_lines(read_connection_files(spark, train, test), STANDARD_TAXONOMY, store)
    return read_stored_records(store)


def validate_connection_files(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Report each delivered file's error counts, unmapped labels and whether it would be accepted.

    This lets senders fix all errors in a file at once. A line with the wrong field count is not
    validated further; any other line can have both invalid features and an invalid label. With
    ``strict``, the job writes the report and then raises ``UnmappedLabelsError`` for the first file
    with unmapped labels.
    """
    output = output or new_scratch_dir(spark, "file-verdicts")
    lines_df = read_table(spark, tables, "connection_lines")
    validated_df = validate_delivery_lines(lines_df, read_taxonomy(spark, tables))
    summary_df = write_table(
        summarize_delivery_validation(validated_df), f"{output}/file_verdicts"
    )
    if strict:
        unmapped_labels_df = summary_df.where("bad_labels > 0").selectExpr(
            "file_id", f"slice(unmapped, 1, {MAX_LABELS_IN_MESSAGE})", "size(unmapped)"
        )
        for file_id, labels, n_unmapped in unmapped_labels_df.orderBy("file_id").take(
            1
        ):
            raise UnmappedLabelsError(
                f"file {file_id}", labels, n_unmapped, f"{output}/file_verdicts"
            )
    return summary_df


def record_store(spark: SparkSession, path: str) -> DeliveryStore:
    return DeliveryStore(spark, path, "file_id", partition_by=["is_test"])


def load_lines(
    lines_df: DataFrame, taxonomy: Lookup, store: DeliveryStore
) -> DataFrame:
    """Validate the lines, save the results as one delivery and return the per-file summary."""
    # The quarantine already records unmapped labels per line, so skip collecting them per file.
    counts_df = summarize_delivery_validation(
        validate_delivery_lines(lines_df, taxonomy)
    ).drop("unmapped")
    summary_df, deduplicate = run_concurrently(
        lines_df.sparkSession,
        lambda: checkpoint(counts_df),
        lambda: make_deduplicator(lines_df, ["file_id", "line_no"]),
    )
    accepted_df, rejected_df = split_lines_by_acceptance(
        lines_df, summary_df, "file_id"
    )
    records_df = select_typed_records(
        with_category(split_lines(deduplicate(accepted_df)), taxonomy),
        before=_LINE_COLUMNS,
        after=["label", "category"],
    )
    invalid_df = validate_delivery_lines(rejected_df, taxonomy).where(
        "fault IS NOT NULL"
    )
    store.save(
        summary_df,
        records_df,
        invalid_df.selectExpr(*_LINE_COLUMNS, "line", "fault").distinct(),
    )
    return summary_df


def read_stored_records(store: DeliveryStore) -> DataFrame:
    """Read the current records, casting the ``is_test`` partition column back to boolean."""
    return store.accepted().selectExpr(
        "file_id",
        "line_no",
        "boolean(is_test) AS is_test",
        "* EXCEPT (file_id, line_no, is_test)",
    )
