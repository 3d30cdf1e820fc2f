"""Binary logistic regression with an L2 penalty on unscaled features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vigilmesh.errors import InputError
from vigilmesh.functions.sql import literal, quoted
from vigilmesh.operators.columns import to_double_array


@dataclass(frozen=True)
class LogisticModel:
    """Coefficients that minimise the summed log loss plus ``penalty / 2 * sum(weight**2)``."""

    weights: dict[str, float]
    intercept: float
    penalty: float = 1.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        penalty: float = 1.0,
        iterations: int = 500,
    ) -> "LogisticModel":
        """Fit on rows without nulls whose ``label_col`` is 0 or 1. Both classes must be present.

        Reaching the ``iterations`` limit counts as non-convergence and raises ``ArithmeticError``.
        """
        n, n_positive = df.selectExpr(
            "count(*)", f"count_if({quoted(label_col)} = 1)"
        ).collect()[0]
        if n_positive in (0, n):
            raise InputError(
                f"the training rows must hold both outcomes of {label_col}"
            )
        # MLlib averages the loss and by default penalises standardised weights; undo both.
        mllib_model = LogisticRegression(
            regParam=penalty / n,
            standardization=False,
            family="binomial",
            maxIter=iterations,
            tol=1e-10,
        ).fit(
            df.select(
                array_to_vector(expr(to_double_array(features))).alias("features"),
                expr(f"double({quoted(label_col)}) AS label"),
            )
        )
        if mllib_model.summary.totalIterations >= iterations:
            raise ArithmeticError(
                f"the logistic fit did not converge in {iterations} iterations"
            )
        weights = dict(zip(features, mllib_model.coefficients.toArray().tolist()))
        return cls(weights, mllib_model.intercept, penalty)

    def margin(self) -> str:
        """Return a SQL expression for the log odds of the positive class."""
        terms = [
            f"{literal(weight)} * {quoted(name)}"
            for name, weight in self.weights.items()
        ]
        return f"({' + '.join(terms)} + {literal(self.intercept)})"

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``: 1 where the margin is positive, else 0."""
        return df.selectExpr("*", f"bigint({self.margin()} > 0) AS predicted")

    def objective(self, label_col: str) -> str:
        """Return a SQL aggregate expression for the model's L2-regularised log loss."""
        neg_margin = f"(IF({quoted(label_col)} = 1, -1, 1) * {self.margin()})"
        squared_norm = sum(weight**2 for weight in self.weights.values())
        log_loss = f"greatest({neg_margin}, 0) + log1p(exp(-abs({neg_margin})))"
        return f"sum({log_loss}) + {literal(self.penalty * squared_norm / 2)}"
