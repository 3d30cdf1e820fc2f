"""Class codes, logits and confusion matrices.

A matrix is an array of rows: ``matrix[actual][predicted]`` counts records.
"""

from collections.abc import Iterable, Sequence

from vigilmesh.domain import CLASSES
from vigilmesh.functions.numbers import ratio_or_zero
from vigilmesh.functions.sql import array_of, literal

N_CLASSES = len(CLASSES)


def class_code(name: str, classes: Sequence[str] = CLASSES) -> str:
    """The name's position in the sorted class list. Null stays null; other names are errors."""
    code = f"try_element_at({literal({c: i for i, c in enumerate(sorted(classes))})}, {name})"
    unknown = f"raise_error(concat('unknown class: ', {name}))"
    return f"coalesce({code}, IF({name} IS NULL, NULL, {unknown}))"


def class_name(code: str, classes: Sequence[str] = CLASSES) -> str:
    return f"{literal(sorted(classes))}[{code}]"


def predicted_class(logits: str) -> str:
    """The position of the largest logit; the first wins a tie."""
    return f"(array_position({logits}, array_max({logits})) - 1)"


def softmax(logits: str, size: int = N_CLASSES) -> str:
    terms = _shifted_exponentials(logits, size)
    return array_of(f"{term} / {_sum_terms(terms)}" for term in terms)


def cross_entropy(logits: str, actual: str, size: int = N_CLASSES) -> str:
    """``-ln(softmax(logits)[actual])``, finite and non-negative however large the logits are."""
    gap = f"(double(array_max({logits})) - {logits}[{actual}])"
    return f"(ln({_sum_terms(_shifted_exponentials(logits, size))}) + {gap})"


def class_counts(code: str, size: int = N_CLASSES) -> str:
    """Aggregate: the number of rows of each class, zeros included."""
    return array_of(f"count_if({code} = {each})" for each in range(size))


def confusion_matrix_agg(actual: str, predicted: str, size: int = N_CLASSES) -> str:
    """Aggregate: the confusion matrix of the rows."""
    return array_of(
        array_of(
            f"count_if({actual} = {row} AND {predicted} = {col})" for col in range(size)
        )
        for row in range(size)
    )


def sum_matrices(matrix: str, size: int = N_CLASSES) -> str:
    """Aggregate: the cell-by-cell sum, in doubles so that no count is too large."""
    return array_of(
        array_of(f"sum(double({matrix}[{row}][{col}]))" for col in range(size))
        for row in range(size)
    )


def row_total(matrix: str, row: int | str, size: int = N_CLASSES) -> str:
    return _sum_terms(f"{matrix}[{row}][{col}]" for col in range(size))


def column_total(matrix: str, col: int | str, size: int = N_CLASSES) -> str:
    return _sum_terms(f"{matrix}[{row}][{col}]" for row in range(size))


def matrix_total(matrix: str, size: int = N_CLASSES) -> str:
    return _sum_terms(row_total(matrix, row, size) for row in range(size))


def diagonal_total(matrix: str, size: int = N_CLASSES) -> str:
    return _sum_terms(f"{matrix}[{each}][{each}]" for each in range(size))


def accuracy(matrix: str, size: int = N_CLASSES) -> str:
    """The correct share of all records; null without records."""
    return f"try_divide({diagonal_total(matrix, size)}, {matrix_total(matrix, size)})"


def class_recall(matrix: str, actual: int | str, size: int = N_CLASSES) -> str:
    """The correct share of one class's records (its recall); 0 without records."""
    return ratio_or_zero(
        f"{matrix}[{actual}][{actual}]", row_total(matrix, actual, size)
    )


def f1_score(matrix: str, code: int | str, size: int = N_CLASSES) -> str:
    """The harmonic mean of one class's precision and recall; 0 where that is undefined."""
    involved = (
        f"double({row_total(matrix, code, size)}) + {column_total(matrix, code, size)}"
    )
    return ratio_or_zero(f"2D * {matrix}[{code}][{code}]", involved)


def _sum_terms(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _shifted_exponentials(logits: str, size: int) -> list[str]:
    return [
        f"exp(double({logits}[{each}]) - array_max({logits}))" for each in range(size)
    ]
