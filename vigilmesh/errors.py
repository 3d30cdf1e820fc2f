"""Exceptions raised for invalid job input. The CLI prints them without a traceback."""

from collections.abc import Sequence

# Maximum number of labels in an error message. The message points to the full list.
MAX_LABELS_IN_MESSAGE = 100


class InputError(ValueError):
    """The job cannot run because its input data or configuration is invalid."""


class ModelError(InputError):
    """A model or its fitted state is missing or has the wrong shape."""


class NoTrainingRecordsError(InputError):
    def __init__(self) -> None:
        super().__init__("there are no training records")


class UnmappedLabelsError(InputError):
    """The input has ``total`` unknown attack names, all listed in the table ``listing``."""

    def __init__(
        self, source: str, first: Sequence[str | None], total: int, listing: str
    ):
        self.labels = list(first)
        self.total = total
        self.listing = listing
        suffix = f" and {total - len(first)} more" if total > len(first) else ""
        super().__init__(
            f"{source} holds {total} labels outside the taxonomy: {self.labels}{suffix}; "
            f"all are listed in {listing}"
        )
