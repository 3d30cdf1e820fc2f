"""A scaler updated incrementally from moments stored per day, delivery and feature."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from vigilmesh.domain import NUMERIC_FEATURES
from vigilmesh.errors import InputError
from vigilmesh.functions.sql import literal
from vigilmesh.operators.ordering import get_latest_records
from vigilmesh.operators.scaling import cumulative_moments, feature_moments, with_scale
from vigilmesh.plans.inputs import read_training_connections
from vigilmesh.session import checkpoint, new_scratch_dir
from vigilmesh.sources.versioned import VersionedTable


def incremental_scaler_merge(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    days: tuple[str, ...] = (),
    delivery: str | None = None,
) -> DataFrame:
    """Merge training records into the stored scaler, and return the scaler as of each day.

    Earlier days are never reread. For a cumulative table, pass the new or corrected ``days``: only
    those are scanned, and their stored moments are overwritten. For a table containing only new
    records, pass ``delivery``: its records are appended idempotently to their days, however late
    they arrive. With neither, every day in the table is overwritten, unless one would lose records.
    """
    output = output or new_scratch_dir(spark, "daily-scaler")
    if days and delivery:
        raise InputError("name either the days to replace or the delivery to add")
    daily_moments = feature_moments(
        records_of_days(spark, tables, days), NUMERIC_FEATURES, by=["as_of"]
    )
    daily_moments = daily_moments.selectExpr(
        "*", f"string({literal(delivery)}) AS delivery", "TRUE AS counts"
    )
    state = VersionedTable(spark, f"{output}/daily_moments", daily_moments.schema)
    if versions := state.versions():
        stored = state.read(versions[-1:]).drop("version")
        if delivery:
            daily_moments = _append_delivery(stored, daily_moments, delivery)
        else:
            daily_moments = _replace_days(stored, daily_moments, days)

    running_moments = cumulative_moments(
        state.read([state.write(daily_moments)]).where("counts"), "as_of"
    )
    scalers = with_scale(
        get_latest_records(running_moments, ["as_of", "feature"], ["n"])
    )
    return scalers.selectExpr("as_of", "feature", "n", "mean", "scale")


def records_of_days(
    spark: SparkSession, tables: str, days: tuple[str, ...] = ()
) -> DataFrame:
    """Read the training records for ``days`` (all days if empty), adding an ``as_of`` date."""
    # Range predicates on captured_at are pushed down to the scan; a filter on its date would not be.
    range_template = (
        "captured_at >= TIMESTAMP_NTZ '{}' AND captured_at < TIMESTAMP_NTZ '{}'"
    )
    predicates = (
        range_template.format(day, day + timedelta(1))
        for day in map(date.fromisoformat, days)
    )
    records = read_training_connections(spark, tables).selectExpr(
        "*", "date(captured_at) AS as_of"
    )
    return records.where(" OR ".join(predicates) or "captured_at IS NOT NULL")


def _append_delivery(
    stored: DataFrame, incoming: DataFrame, delivery: str
) -> DataFrame:
    is_new = stored.where(f"delivery = {literal(delivery)}").isEmpty()
    return stored.unionByName(incoming) if is_new else stored


def _replace_days(
    stored: DataFrame, incoming: DataFrame, days: tuple[str, ...]
) -> DataFrame:
    """Overwrite days, soft-deleting their deliveries so that those cannot be appended again."""
    incoming = checkpoint(incoming)
    if not days:
        stored_counts, incoming_counts = (
            dict(
                moments.where("counts AND pos = 0").groupBy("as_of").sum("n").collect()
            )
            for moments in (stored, incoming)
        )
        if shrinking_days := sorted(
            str(day)
            for day, n in incoming_counts.items()
            if n < stored_counts.get(day, 0)
        ):
            raise InputError(
                f"{', '.join(shrinking_days)} would lose records; name a delivery to add late records, "
                "or the days to correct them"
            )
        days = tuple(map(str, incoming_counts))
    is_replaced = f"array_contains(CAST({literal(days)} AS ARRAY<DATE>), as_of)"
    updated = stored.selectExpr(
        "* EXCEPT (counts)", f"counts AND NOT {is_replaced} AS counts"
    )
    return updated.where("counts OR delivery IS NOT NULL").unionByName(incoming)
