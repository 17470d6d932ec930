"""L2-regularised logistic regression on unscaled features, for one or many models at a time.

Each model minimises the weighted sum of its rows' log loss plus half the sum of its squared
coefficients; the intercept is not penalised.

The churn features are unscaled and collinear, so MLlib's L-BFGS needs over a hundred passes per
model to converge. Iteratively reweighted least squares needs about eight, and all the models in a
cross-validation can share those passes. The one-hot block of the Hessian is sparse (only
co-occurring indicator pairs are aggregated), so the method scales to high-cardinality categories.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from holdfast.functions.health import sigmoid
from holdfast.models.numeric_rows import NumericRows, Statistic
from holdfast.models.preprocessing import Vocabulary, category_index_column
from holdfast.runtime import run_concurrently, nested_literal
from holdfast.sources.files import read_text, write_text

_MAX_PASSES = 200
_TOLERANCE = 1e-9
_RESIDUAL_RELATIVE_TOLERANCE = 1e-13

_PARAMETERS_SCHEMA = (
    "array<struct<intercept:double, coefficients:array<double>, fills:array<double>>>"
)


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model, with the imputation values and vocabulary needed to score new rows."""

    numeric: Sequence[str]
    vocabulary: Vocabulary
    fills: Mapping[str, float]
    coefficients: Sequence[float]
    intercept: float

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, *self.vocabulary.values]

    @property
    def named_coefficients(self) -> dict[str, float]:
        names = [*self.numeric, *self.vocabulary.indicator_names]
        return dict(zip(names, self.coefficients, strict=True))

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``terms``, a struct of each feature's log-odds contribution."""
        return _with_terms(df, [self], lit(0))

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticModel":
        saved = json.loads(read_text(spark, path))
        return cls(**saved | {"vocabulary": Vocabulary(**saved["vocabulary"])})


@dataclass(frozen=True, eq=False)
class Objective:
    """Per-model training settings: sample weights (0 excludes a row) and imputation values."""

    weight: Column
    fills: Mapping[str, float] = field(default_factory=dict)


def with_probability(
    df: DataFrame, model: LogisticModel | None, output_col: str
) -> DataFrame:
    """Add the predicted probability of label 1, or null if no model could be fitted."""
    return with_selected_model_probability(df, [model], lit(0), output_col)


def with_selected_model_probability(
    df: DataFrame,
    models: Sequence[LogisticModel | None],
    model_index: Column,
    output_col: str,
) -> DataFrame:
    """Score each row with the model at ``model_index``. The models must be fitted together."""
    if not any(models):
        return df.withColumn(output_col, lit(None).cast("double"))
    probability = sigmoid(col("log_odds")).alias(output_col)
    return _with_terms(df, models, model_index).select(*df.columns, probability)


def fit_logistic(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    vocabulary: Vocabulary,
    objectives: Sequence[Objective],
) -> list[LogisticModel]:
    """Fit one model per objective. Each objective must give positive weight to both classes.

    Raises ``RuntimeError`` if a fit does not converge.
    """
    solutions = (
        _solve(df, label_col, numeric_cols, vocabulary, objectives)
        if objectives
        else []
    )
    return [
        LogisticModel(
            list(numeric_cols), vocabulary, objective.fills, solution[:-1], solution[-1]
        )
        for objective, solution in zip(objectives, solutions, strict=True)
    ]


def _with_terms(
    df: DataFrame, models: Sequence[LogisticModel | None], model_index: Column
) -> DataFrame:
    reference_model = next(model for model in models if model)
    terms = {
        name: f"coalesce({name}, _model.fills[{index}]) * _model.coefficients[{index}]"
        for index, name in enumerate(reference_model.numeric)
    }
    offset = len(terms)
    for name, values in reference_model.vocabulary.values.items():
        index_expr = f"int({category_index_column(name)})"
        terms[name] = (
            f"if({index_expr} < {len(values)}, _model.coefficients[{offset} + {index_expr}], 0)"
        )
        offset += len(values)

    def get_params(model: LogisticModel) -> dict:
        fills = [model.fills.get(name) for name in model.numeric]
        return {
            "intercept": model.intercept,
            "coefficients": model.coefficients,
            "fills": fills,
        }

    model_params = nested_literal(
        [model and get_params(model) for model in models], _PARAMETERS_SCHEMA
    )
    return (
        reference_model.vocabulary.with_slots(df)
        .withColumn("_model", get(model_params, model_index))
        .selectExpr(
            *df.columns,
            f"struct({', '.join(f'{term} AS {name}' for name, term in terms.items())}) AS terms",
            f"_model.intercept + {' + '.join(terms.values())} AS log_odds",
        )
    )


def _solve(
    df: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    vocabulary: Vocabulary,
    objectives: Sequence[Objective],
) -> list[list[float]]:
    weights = {
        f"weight_{index}": objective.weight
        for index, objective in enumerate(objectives)
    }
    train_df = vocabulary.with_places(df).withColumns(weights)
    train_df = train_df.where(" OR ".join(f"{name} > 0" for name in weights))
    data, pair_codes = run_concurrently(
        df.sparkSession,
        lambda: NumericRows(
            train_df.select(
                *numeric_cols, *vocabulary.slot_columns, label_col, *weights
            )
        ),
        lambda: _encode_indicator_pairs(
            train_df.select(*vocabulary.slot_columns), vocabulary.n_places
        ),
    )
    fills = np.array(
        [[obj.fills.get(name, np.nan) for name in numeric_cols] for obj in objectives]
    )

    solvers = [
        _NewtonSolver(len(numeric_cols) + 1, vocabulary.n_places, pair_codes)
        for _ in objectives
    ]
    for _ in range(_MAX_PASSES):
        trial_params = {
            index: solver.trial
            for index, solver in enumerate(solvers)
            if not solver.done
        }
        if not trial_params:
            return [solver.solution() for solver in solvers]
        statistic = _build_loss_statistic(
            trial_params, fills, len(vocabulary.values), vocabulary.n_places, pair_codes
        )
        sums = data.total(statistic, len(trial_params) * solvers[0].n_sums)
        if not np.isfinite(sums).all():
            raise ValueError("model inputs must be finite, and nulls need a fill value")
        for index, model_sums in zip(
            trial_params, np.split(sums, len(trial_params)), strict=True
        ):
            solvers[index].advance(model_sums)
    raise RuntimeError(f"logistic regression did not converge in {_MAX_PASSES} passes")


def _encode_indicator_pairs(indices_df: DataFrame, n_indices: int) -> np.ndarray:
    """Return sorted codes ``a * n_indices + b`` for co-occurring indicators and the diagonal."""
    diagonal_codes = np.arange(n_indices) * (n_indices + 1)
    code_exprs = [
        f"{a} * {n_indices}L + {b}"
        for a in indices_df.columns
        for b in indices_df.columns
        if a != b
    ]
    if not code_exprs:
        return diagonal_codes
    observed_df = indices_df.selectExpr(
        f"explode(array({', '.join(code_exprs)}))"
    ).distinct()
    return np.union1d(diagonal_codes, observed_df.toArrow().column(0).to_numpy())


def _build_loss_statistic(
    trial_params: Mapping[int, np.ndarray],
    fills: np.ndarray,
    n_categories: int,
    n_indices: int,
    pair_codes: np.ndarray,
) -> Statistic:
    """Build a function that computes a block's :class:`_LossSums` at each model's trial point."""
    split_points = np.cumsum([fills.shape[1], n_categories, 1])

    def compute_block_sums(block: np.ndarray) -> np.ndarray:
        numeric, indices, labels, weights = np.split(block, split_points, axis=1)
        indices = indices.T.astype(np.int64)
        pair_indices = np.searchsorted(
            pair_codes, indices[:, None] * n_indices + indices
        )
        dense = np.hstack([numeric, np.ones_like(labels)])
        sign = 2 * labels[:, 0] - 1

        def sum_by_index(
            index: np.ndarray, values: np.ndarray, size: int = n_indices
        ) -> np.ndarray:
            return np.bincount(
                index.ravel(), np.broadcast_to(values, index.shape).ravel(), size
            )

        parts = []
        for model_index, params in trial_params.items():
            dense[:, :-1] = np.where(np.isnan(numeric), fills[model_index], numeric)
            log_odds = dense @ params[:-n_indices] + params[-n_indices:][indices].sum(
                axis=0
            )
            losses = np.logaddexp(0, -sign * log_odds)
            weight = weights[:, model_index]
            error_prob = -np.expm1(-losses)
            gradient = -weight * sign * error_prob
            curvature = weight * error_prob * (1 - error_prob)
            scaled = dense.T * curvature
            parts += [
                [weight @ losses],
                gradient @ dense,
                sum_by_index(indices, gradient),
                scaled @ dense,
            ]
            parts += [sum_by_index(indices, column) for column in scaled]
            parts += [sum_by_index(pair_indices, curvature, len(pair_codes))]
        return np.concatenate(parts, axis=None)

    return compute_block_sums


class _LossSums(NamedTuple):
    """The loss, its gradient, and the dense, dense-indicator and indicator-pair Hessian blocks."""

    loss: np.ndarray
    gradient: np.ndarray
    dense: np.ndarray
    mixed: np.ndarray
    paired: np.ndarray


class _NewtonSolver:
    """Newton's method with backtracking for a single model.

    The parameter vector holds ``n_dense`` coefficients, the last being the intercept, followed by
    one coefficient per global indicator index.
    """

    def __init__(self, n_dense: int, n_indices: int, pair_codes: np.ndarray) -> None:
        self.trial = np.zeros(n_dense + n_indices)
        self.done = False
        self._n_dense = n_dense
        self._pair_rows, self._pair_columns = np.divmod(pair_codes, n_indices)
        sizes = _LossSums(
            1, len(self.trial), n_dense**2, n_dense * n_indices, len(pair_codes)
        )
        *self._cuts, self.n_sums = np.cumsum(sizes).tolist()
        self._penalised = np.where(np.arange(len(self.trial)) == n_dense - 1, 0.0, 1.0)
        self._best, self._best_loss = self.trial, np.inf
        self._last_gain = np.inf

    def solution(self) -> list[float]:
        """Return the numeric coefficients, the indicator coefficients and then the intercept."""
        numeric_coefs, intercept, indicator_coefs = np.split(
            self.trial, [self._n_dense - 1, self._n_dense]
        )
        return np.concatenate([numeric_coefs, indicator_coefs[:-1], intercept]).tolist()

    def advance(self, packed_sums: np.ndarray) -> None:
        """Take a Newton step from the trial point, or halve the last step if the loss increased."""
        sums = _LossSums(*np.split(packed_sums, self._cuts))
        loss = sums.loss.item() + self._penalised @ self.trial**2 / 2
        if loss > self._best_loss * (1 + 1e-12):
            self.trial = (self.trial + self._best) / 2
            return
        gradient = sums.gradient + self._penalised * self.trial
        step = self._newton_step(sums, gradient)
        self._best, self._best_loss = self.trial, loss
        self.trial = self.trial - step
        # The Newton decrement drops sharply near the optimum. A small decrement that shrinks slowly
        # means instead that an outlier row still dominates the curvature.
        decrement = gradient @ step
        self.done = decrement <= min(_TOLERANCE, self._last_gain / 100)
        self._last_gain = decrement

    def _newton_step(self, sums: _LossSums, gradient: np.ndarray) -> np.ndarray:
        """Eliminate the large, well-scaled indicator block and solve the small Schur complement."""
        n = self._n_dense
        mixed = sums.mixed.reshape(n, -1)
        *solved_mixed, solved_gradient = self._divide_by_pairs(
            np.vstack([mixed, gradient[n:]]), sums.paired
        )
        hessian = (
            sums.dense.reshape(n, n)
            + np.diag(self._penalised[:n])
            - solved_mixed @ mixed.T
        )
        # Scale to a unit diagonal so that very different feature magnitudes do not hurt precision.
        scale = np.sqrt(np.diag(hessian))
        reduced_gradient = (gradient[:n] - mixed @ solved_gradient) / scale
        dense_step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), reduced_gradient)[0]
            / scale
        )
        return np.concatenate([dense_step, solved_gradient - dense_step @ solved_mixed])

    def _divide_by_pairs(self, rhs: np.ndarray, pair_hessian: np.ndarray) -> np.ndarray:
        """Solve the penalised indicator block for each row of ``rhs`` by conjugate gradients."""
        on_diagonal = self._pair_rows == self._pair_columns
        entries = pair_hessian + on_diagonal
        diagonal = entries[on_diagonal]
        row_starts = np.searchsorted(self._pair_rows, np.arange(len(diagonal)))

        def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (left * right).sum(axis=1, keepdims=True) + np.finfo(float).tiny

        solution = np.zeros_like(rhs)
        residual = rhs
        direction = rhs / diagonal
        sq_norm = dot(residual, direction)
        tolerance = sq_norm * _RESIDUAL_RELATIVE_TOLERANCE**2 + np.finfo(float).tiny
        for _ in range(100 * len(diagonal)):
            unconverged = sq_norm > tolerance
            if not unconverged.any():
                return solution
            matvec = np.add.reduceat(
                entries * direction[:, self._pair_columns], row_starts, axis=1
            )
            step_size = unconverged * sq_norm / dot(direction, matvec)
            solution = solution + step_size * direction
            residual = residual - step_size * matvec
            sq_norm, prev_sq_norm = dot(residual, residual / diagonal), sq_norm
            direction = residual / diagonal + sq_norm / prev_sq_norm * direction
        raise RuntimeError(
            "logistic regression did not converge: a step could not be solved for"
        )
