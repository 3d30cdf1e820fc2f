"""Label validation, vocabularies, scaling, and the datasets shared by training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import TEXT_FEATURES
from vigilmesh.errors import (
    MAX_LABELS_IN_MESSAGE,
    NoTrainingRecordsError,
    UnmappedLabelsError,
)
from vigilmesh.functions.classes import class_code
from vigilmesh.functions.sql import quoted_column_list, literal, aliased_columns
from vigilmesh.operators.columns import unpivot_text_columns
from vigilmesh.operators.features import FeatureState, text_features
from vigilmesh.operators.lookups import Lookup
from vigilmesh.operators.metrics import inverse_frequency_weights
from vigilmesh.operators.ordering import with_position
from vigilmesh.operators.record_lines import (
    validate_delivery_lines,
    split_lines_by_acceptance,
    split_lines,
)
from vigilmesh.operators.scaling import summarize_scaled_drift, scaler_table
from vigilmesh.operators.taxonomy import (
    unmapped_label_counts,
    filter_valid_records,
    with_rejection_reason,
)
from vigilmesh.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    Vocabulary,
    assign_codes,
    distinct_values,
    merge_values,
)
from vigilmesh.plans.inputs import (
    read_taxonomy,
    read_training_connections,
    read_valid_connections,
)
from vigilmesh.session import checkpoint, new_scratch_dir, run_concurrently
from vigilmesh.sources.models import save_state
from vigilmesh.sources.tables import read_table, write_table
from vigilmesh.sources.versioned import VersionedTable


def prepare_datasets(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Convert the valid connection records to class codes and standardised feature vectors.

    Writes the train and test sets to ``prepared``, invalid records with their rejection reason to
    ``unusable``, and the vocabularies, scaler and class list to ``state``.
    """
    output = output or new_scratch_dir(spark, "prepared")
    return prepare_connections(spark, tables, output).drop("site_id")


def prepare_connections(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Prepare the datasets as in ``prepare_datasets``, keeping ``site_id`` in the result.

    One scan fits the feature state. A second writes all records, with the valid ones in their own
    partition.
    """
    connections = read_table(spark, tables, "connections")
    taxonomy = read_taxonomy(spark, tables)
    state = FeatureState.fit(filter_valid_records(connections, taxonomy))
    validated = with_rejection_reason(connections, taxonomy).selectExpr(
        "*",
        f"{class_code('category')} AS class_code",
        f"IF(reason IS NULL, NULL, struct({quoted_column_list(connections.columns)}, reason)) AS refused",
    )
    passthrough_columns = ["record_id", "site_id", "refused"]
    written = write_prepared_datasets(
        validated, state, passthrough_columns, output, usable="reason IS NULL"
    )
    write_table(written.where("NOT usable").select("refused.*"), f"{output}/unusable")
    return written.where("usable").drop("usable", "refused")


def write_prepared_datasets(
    records: DataFrame,
    state: FeatureState,
    keep: Sequence[str],
    output: str,
    usable: str = "TRUE",
) -> DataFrame:
    """Encode, standardise and write ``records``, and save the feature state used to do so."""
    spark = records.sparkSession
    prepared = state.standardize(
        state.vocabulary.encode(records, strict=False)
    ).selectExpr(
        *keep, "is_test", "class_code", "category", "features", f"{usable} AS usable"
    )
    written, _ = run_concurrently(
        spark,
        lambda: write_table(
            prepared, f"{output}/prepared", partition_by=["usable", "is_test"]
        ),
        lambda: save_state(spark, state, f"{output}/state"),
    )
    return written


def unmapped_labels(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """List the labels missing from the taxonomy, sorted, for the train and test sets.

    Their records are excluded from training, so each label includes its count and first record ID
    for debugging. Matching is exact, and null sorts last. With ``strict``, any unmapped label fails
    the job after the full report is written to ``output``.
    """
    connections = read_table(spark, tables, "connections")
    counts = unmapped_label_counts(
        connections, read_taxonomy(spark, tables), "record_id", by=["is_test"]
    )
    report = with_position(
        counts, ["label IS NULL", "label"], by=["is_test"]
    ).selectExpr(
        "is_test", "position + 1 AS place", "label", "n", "first_row AS first_record_id"
    )
    if strict:
        path = f"{output or new_scratch_dir(spark, 'unmapped-labels')}/unmapped_labels"
        report = write_table(report, path)
        for is_test, total in (
            report.groupBy("is_test").count().orderBy("is_test").take(1)
        ):
            split_report = report.where(f"is_test <=> {literal(is_test)}").orderBy(
                "place"
            )
            labels = [row.label for row in split_report.take(MAX_LABELS_IN_MESSAGE)]
            source = "the test set" if is_test else "the train set"
            raise UnmappedLabelsError(source, labels, total, path)
    return report


def attack_category_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the train and test records of every known attack, including zero counts.

    Features are not validated. ``test_only`` flags attacks that appear in the test set but not in
    the training set.
    """
    records = read_table(spark, tables, "connections").selectExpr(
        "label AS attack", "is_test"
    )
    taxonomy = read_table(spark, tables, "attack_taxonomy")
    aggregates = aliased_columns(
        category="max(category)",
        n_train="count_if(NOT is_test)",
        n_test="count_if(is_test)",
    )
    return (
        records.unionByName(taxonomy, allowMissingColumns=True)
        .groupBy("attack")
        .agg(*aggregates)
        .where("category IS NOT NULL")
        .selectExpr(
            "attack",
            "category",
            f"{class_code('category')} AS class_code",
            "n_train",
            "n_test",
            "n_train = 0 AND n_test > 0 AS test_only",
        )
    )


def fit_vocabularies(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the text feature vocabularies, with train and test counts for each value.

    A code is the value's rank in code-point order among the valid records, so it is independent of
    frequency and row order.
    """
    output = output or new_scratch_dir(spark, "vocabularies")
    records = read_valid_connections(spark, tables)
    value_counts = (
        unpivot_text_columns(records, text_features(records), keep=["is_test"])
        .groupBy("column_name", "val")
        .agg(
            *aliased_columns(
                n_train="count_if(NOT is_test)", n_test="count_if(is_test)"
            )
        )
    )
    vocabularies = assign_codes(value_counts).selectExpr(
        "column_name", "val", "code", "n_train", "n_test"
    )
    store = VersionedTable(spark, f"{output}/vocabularies", vocabularies.schema)
    return store.read([store.write(vocabularies)]).drop("version")


def vocabulary_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Merge values from newly delivered files into the vocabularies, and report code changes.

    Codes are ranks, so a new value shifts all later codes and would silently change a saved
    model's input. The merged vocabularies are therefore written as a new version, and are always
    compared with the first version, on which the saved models were trained.
    """
    output = output or new_scratch_dir(spark, "vocabularies")
    store = VersionedTable(spark, f"{output}/vocabularies", VOCABULARY_SCHEMA)
    taxonomy = read_taxonomy(spark, tables)

    def get_or_create_versions() -> list[int]:
        if not store.versions():
            records = filter_valid_records(
                read_table(spark, tables, "connections"), taxonomy
            )
            store.write(Vocabulary.fit(records, TEXT_FEATURES).to_table(spark))
        return store.versions()

    versions, incoming_values = run_concurrently(
        spark,
        get_or_create_versions,
        lambda: _extract_delivery_values(
            read_table(spark, tables, "connection_lines"), taxonomy
        ),
    )
    baseline = store.read(versions[:1])
    latest = store.read(versions[-1:])
    all_values = incoming_values.unionByName(latest.selectExpr("column_name", "val"))
    merged = checkpoint(merge_values(baseline, all_values))
    n_merged, n_stored = run_concurrently(spark, merged.count, latest.count)
    if n_merged > n_stored:
        store.write(merged.selectExpr("column_name", "val", "new_code AS code"))
    return merged.selectExpr(
        "*",
        "CASE WHEN old_code IS NULL THEN 'added' WHEN old_code = new_code THEN 'kept' "
        "ELSE 'moved' END AS change",
    )


def fit_scaler(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit the mean and scale of all 41 features, and save them with the matching vocabularies.

    Only valid training records are used, to avoid leaking the test distribution into a model. The
    result is empty if there are none.
    """
    output = output or new_scratch_dir(spark, "scaler")
    try:
        state = FeatureState.fit(read_valid_connections(spark, tables))
    except NoTrainingRecordsError:
        scales = ()
    else:
        scales = state.scales
        save_state(spark, state, f"{output}/state")
    scaler = write_table(scaler_table(spark, scales), f"{output}/scaler")
    return scaler.selectExpr(
        "feature", "pos", "n", "mean", "scale", "minimum = maximum AS is_constant"
    )


def scaled_test_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how far each standardised test feature drifts from the training distribution.

    A mean far from 0, a standard deviation far from 1, or values outside the training range
    indicate covariate shift between the training and test traffic.
    """
    records = read_valid_connections(spark, tables)
    try:
        state = FeatureState.fit(records)
    except NoTrainingRecordsError:
        return summarize_scaled_drift(records, scales=())
    return summarize_scaled_drift(
        state.vocabulary.encode(records.where("is_test")), state.scales
    )


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Count the training records of each class and derive inverse-frequency loss weights.

    With these weights, every class contributes equally to the loss. They are not normalised, and a
    class with no records has no weight.
    """
    return inverse_frequency_weights(read_training_connections(spark, tables))


def _extract_delivery_values(lines: DataFrame, taxonomy: Lookup) -> DataFrame:
    """Return the distinct text values in valid files; duplicate lines do not affect the result."""
    invalid_lines = validate_delivery_lines(lines, taxonomy).where("fault IS NOT NULL")
    rejected_files = checkpoint(
        invalid_lines.selectExpr("file_id", "FALSE AS accepted").distinct()
    )
    accepted_lines, _ = split_lines_by_acceptance(lines, rejected_files, "file_id")
    return distinct_values(split_lines(accepted_lines), TEXT_FEATURES)
