"""Classification metrics, mostly derived from a confusion matrix built in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigilmesh.domain import CLASSES, NORMAL_CLASS
from vigilmesh.functions.classes import (
    N_CLASSES,
    accuracy,
    class_recall,
    class_counts,
    class_name,
    column_total,
    confusion_matrix_agg,
    diagonal_total,
    f1_score,
    matrix_total,
    predicted_class,
    row_total,
)
from vigilmesh.functions.numbers import all_finite, ratio_or_zero
from vigilmesh.functions.sql import array_of, literal, aliased_columns, quoted
from vigilmesh.operators.ordering import with_running_totals


def is_valid_output(label: str = "label", logits: str = "logits") -> str:
    """Return a SQL predicate that checks for a valid class code and one finite logit per class."""
    return (
        f"({label} BETWEEN 0 AND {N_CLASSES - 1} AND size({logits}) = {N_CLASSES}"
        f" AND {all_finite(logits)})"
    )


def filter_valid_outputs(outputs: DataFrame) -> DataFrame:
    """Keep valid model outputs, rename ``label`` to ``actual`` and add ``predicted``."""
    return outputs.where(is_valid_output()).selectExpr(
        "* EXCEPT (label)",
        "label AS actual",
        f"{predicted_class('logits')} AS predicted",
    )


def build_confusion_matrices(
    scored_df: DataFrame, by: Sequence[str] = (), size: int = N_CLASSES
) -> DataFrame:
    """Return one confusion ``matrix`` per group from ``actual`` and ``predicted`` class codes."""
    return scored_df.groupBy(*by).agg(
        *aliased_columns(matrix=confusion_matrix_agg("actual", "predicted", size))
    )


def with_accuracy(matrices: DataFrame, size: int = N_CLASSES) -> DataFrame:
    """Add ``n``, ``n_correct``, ``accuracy`` and ``class_accuracy`` to rows with a ``matrix``."""
    recalls = array_of(class_recall("matrix", code, size) for code in range(size))
    return matrices.selectExpr(
        "*",
        f"{matrix_total('matrix', size)} AS n",
        f"{diagonal_total('matrix', size)} AS n_correct",
        f"{accuracy('matrix', size)} AS accuracy",
        f"{recalls} AS class_accuracy",
    )


def explode_matrix_rows(matrices: DataFrame, size: int = N_CLASSES) -> DataFrame:
    """Explode by ``actual`` class, adding ``support``, ``predicted_counts``, ``class_accuracy``."""
    return matrices.selectExpr(
        "*", f"explode({literal(range(size))}) AS actual"
    ).selectExpr(
        "* EXCEPT (matrix)",
        f"{row_total('matrix', 'actual', size)} AS support",
        "matrix[actual] AS predicted_counts",
        f"{class_recall('matrix', 'actual', size)} AS class_accuracy",
    )


def explode_matrix_cells(matrices: DataFrame, size: int = N_CLASSES) -> DataFrame:
    """Return one row per (``actual``, ``predicted``) pair with its count ``n``, including zeros."""
    cells = matrices.selectExpr(
        "* EXCEPT (matrix)", "posexplode(flatten(matrix)) AS (cell, n)"
    )
    return cells.selectExpr(
        "* EXCEPT (cell, n)",
        f"cell DIV {size} AS actual",
        f"cell % {size}L AS predicted",
        "n",
    )


def class_report(matrices: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus three summary rows."""
    size = len(classes)
    metrics = ("precision", "recall", "f1")

    def build_entry(name: str, scores: Sequence[str], support: str) -> str:
        fields = ", ".join(
            f"{score} AS {metric}" for score, metric in zip(scores, metrics)
        )
        return f"struct({name} AS entry, {fields}, {support} AS support)"

    def weighted_sum(metric: str, weight: str) -> str:
        return f"aggregate(entries, 0D, (so_far, e) -> so_far + e.{metric} * {weight})"

    support = row_total("matrix", "c", size)
    n_predicted = column_total("matrix", "c", size)
    class_scores = [
        ratio_or_zero("matrix[c][c]", n_predicted),
        class_recall("matrix", "c", size),
        f1_score("matrix", "c", size),
    ]
    observed_classes = (
        f"filter({literal(range(size))}, c -> {support} + {n_predicted} > 0)"
    )
    class_entry = build_entry(class_name("c", classes), class_scores, support)
    summaries = [
        build_entry("'accuracy'", ["correct_share"] * len(metrics), "total"),
        build_entry(
            "'macro avg'",
            [f"{weighted_sum(m, '1')} / size(entries)" for m in metrics],
            "total",
        ),
        build_entry(
            "'weighted avg'",
            [f"{weighted_sum(m, 'e.support')} / total" for m in metrics],
            "total",
        ),
    ]
    return matrices.selectExpr(
        "* EXCEPT (matrix)",
        f"transform({observed_classes}, c -> {class_entry}) AS entries",
        f"{matrix_total('matrix', size)} AS total",
        f"{accuracy('matrix', size)} AS correct_share",
    ).selectExpr(
        "* EXCEPT (entries, total, correct_share)",
        f"inline(IF(total > 0, concat(entries, {array_of(summaries)}), NULL))",
    )


def inverse_frequency_weights(
    df: DataFrame, class_col: str = "class_code"
) -> DataFrame:
    """Return each class's row count ``n`` and loss ``weight`` (1 / n, null for an absent class)."""
    counts = df.selectExpr(f"{class_counts(quoted(class_col))} AS counts")
    return counts.selectExpr("posexplode(counts) AS (code, n)").selectExpr(
        "bigint(code) AS class_code",
        f"{class_name('code')} AS category",
        "n",
        "try_divide(1, n) AS weight",
    )


def mean_losses(
    batched_df: DataFrame, class_weights: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the class-weighted and unweighted mean ``loss``, over batches and over rows.

    Rows must have an ``actual`` class and a ``batch_no``. The batch metrics are unweighted means
    of per-batch means, so they depend on how the rows were batched; the other two do not.
    """
    weight = f"{literal(class_weights)}[actual]"
    batch_totals = batched_df.groupBy(*by, "batch_no").agg(
        *aliased_columns(
            n="count(*)",
            plain="sum(loss)",
            weight=f"sum({weight})",
            weighted=f"sum({weight} * loss)",
        )
    )
    return batch_totals.groupBy(*by).agg(
        *aliased_columns(
            n="sum(n)",
            n_batches="count(*)",
            weighted_batch_loss="avg(weighted / weight)",
            plain_batch_loss="avg(plain / n)",
            weighted_loss="sum(weighted) / sum(weight)",
            plain_loss="sum(plain) / sum(n)",
        )
    )


def compute_detection_metrics(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute detection rate, false alarm rate and ROC AUC for any attack versus normal.

    AUC is the fraction of (attack, normal) pairs that the model's margin ranks correctly. It is
    computed from a running count of normal rows ordered by margin, which avoids a cross join.
    """
    attack_logits = ", ".join(
        f"logits[{code}]" for code in range(N_CLASSES) if code != NORMAL_CLASS
    )
    margin_counts = (
        scored_df.selectExpr(
            *by,
            f"double(greatest({attack_logits})) - logits[{NORMAL_CLASS}] AS margin",
            f"actual != {NORMAL_CLASS} AS attack",
            f"predicted != {NORMAL_CLASS} AS alarm",
        )
        .groupBy(*by, "margin")
        .agg(
            *aliased_columns(
                attacks="count_if(attack)",
                normals="count_if(NOT attack)",
                detected="count_if(attack AND alarm)",
                false_alarms="count_if(NOT attack AND alarm)",
            )
        )
    )
    concordant_pairs = "sum(attacks * (normals_before + normals / 2))"
    return (
        with_running_totals(margin_counts, {"normals": "normals"}, ["margin"], by)
        .groupBy(*by)
        .agg(
            *aliased_columns(
                n_attack="sum(attacks)",
                n_normal="sum(normals)",
                detection_rate="try_divide(sum(detected), sum(attacks))",
                false_alarm_rate="try_divide(sum(false_alarms), sum(normals))",
                auc=f"try_divide({concordant_pairs}, double(sum(attacks)) * sum(normals))",
            )
        )
    )
