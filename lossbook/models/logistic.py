"""L2-regularised logistic regression that fits multiple models in shared passes over the data.

Each fit minimises half the squared L2 norm of the standardised coefficients, excluding the intercept, plus
``loss_factor`` times the weighted logistic loss. A scorecard has a few dozen features, so Newton's method is
affordable: tasks aggregate gradients and Hessians, and the solver converges in about five passes, compared with
about 25 for MLlib's L-BFGS. Cross-validation fits and per-segment fits also share these passes.

Indicator features are stored sparsely because dirty categorical data can have arbitrarily high cardinality. The
full Hessian is computed only for the core block: the numeric features, the most frequent indicators and the
intercept. The remaining indicators use a diagonal approximation, corrected by L-BFGS updates. The per-row cost of
a pass is independent of the number of levels.

Rows are assigned to numbered cells, such as folds or segments, and each fit specifies the cells it trains on.
"""

from collections import deque
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.functions.numeric import array_literal, sigmoid
from lossbook.models.scaling import CellMoments
from lossbook.operators.features import Features
from lossbook.operators.frames import create_local_df
from lossbook.session import cached

INVERSE_REGULARISATION = 0.1
MAX_ITERATIONS = 300
CORE_INDICATORS = 64

# Newton's method converges quadratically, so the remaining error is about the square of the last step size.
_STEP_TOLERANCE = 1e-3
_STEP_TOLERANCE_WITHOUT_FULL_HESSIAN = 1e-5
# A small step in a rare indicator's standardised coefficient causes a large change in log-odds, so the
# convergence check scales up the steps of features whose scale is below this threshold.
_RARE_SCALE = 1 / 30
_STEP_HISTORY_SIZE = 30
# Maximum number of aggregated values returned per pass; additional fits are batched into separate passes.
_MAX_SUMS = 4_000_000


@dataclass(frozen=True)
class FitRequest:
    """Settings for one fit. ``balanced`` weights both classes equally; ``without`` lists features to exclude."""

    cells: Collection[int]
    loss_factor: float = INVERSE_REGULARISATION
    balanced: bool = True
    without: Collection[str] = ()


@dataclass(frozen=True)
class LogisticFit:
    """Coefficients for standardised features, with the training set's scaling parameters and class counts."""

    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    coefficients: Sequence[float]
    intercept: float
    class_sizes: Sequence[int]

    def unscaled(self) -> tuple[float, list[float]]:
        """Return the intercept and coefficients on the original feature scale."""
        slopes = np.divide(self.coefficients, self.scales)
        return float(self.intercept - slopes @ self.means), slopes.tolist()

    def level_effects(self, features: Features) -> list[Column]:
        """Return each categorical column's contribution to the log-odds."""
        return _level_effects(
            features, array_literal(self.unscaled()[1], "array<double>")
        )

    def pd(self, features: Features) -> Column:
        """Return the probability of default, computed from unstandardised features."""
        intercept, slopes = self.unscaled()
        terms = [
            value * slope
            for value, slope in zip(features.numeric.values(), slopes)
            if slope
        ]
        return sigmoid(sum([*terms, *self.level_effects(features)], F.lit(intercept)))


def fit_logistic(
    df: DataFrame, features: Features, cell: Column, requests: Sequence[FitRequest]
) -> list[LogisticFit]:
    """Fit one model per request to ``target``. Features must be non-null; rows with a null cell are excluded."""
    design_df = df.select(
        cell.cast("int").alias("cell"),
        "target",
        F.array(*features.numeric.values()).cast("array<double>").alias("features"),
        F.array(*[F.coalesce(index, F.lit(-1)) for index in features.active])
        .cast("array<int>")
        .alias("active"),
    ).filter(F.col("cell").isNotNull())
    with cached(design_df):
        moments = CellMoments.measure(design_df, len(features.indicators))
        solvers = [_NewtonSolver(request, features, moments) for request in requests]
        for _ in range(MAX_ITERATIONS):
            unconverged = [solver for solver in solvers if not solver.finished]
            if not unconverged:
                return [solver.fit() for solver in solvers]
            for batch in batched(
                unconverged, max(1, _MAX_SUMS // solvers[0].sum_count)
            ):
                for solver, sums in zip(batch, _loss_sums(design_df, batch)):
                    solver.advance(sums)
    raise RuntimeError(
        f"The logistic regression has not converged after {MAX_ITERATIONS} passes"
    )


def score_with_selected_fit(
    df: DataFrame, features: Features, fits: Sequence[LogisticFit], fit_index: Column
) -> DataFrame:
    """Add a ``pd`` column, scoring each row with the model at ``fit_index`` in ``fits``.

    Coefficients are broadcast-joined with one row per fit, so the query plan does not grow with the number of fits.
    """
    rows = [(index, *fit.unscaled()) for index, fit in enumerate(fits)]
    fits_df = create_local_df(
        df.sparkSession, rows, "fit_number int, fit_offset double, slopes array<double>"
    )
    terms = [
        value * F.expr(f"slopes[{index}]")
        for index, value in enumerate(features.numeric.values())
    ]
    pd = sigmoid(
        sum([*terms, *_level_effects(features, F.col("slopes"))], F.col("fit_offset"))
    )
    return (
        df.join(F.broadcast(fits_df), fit_index == F.col("fit_number"))
        .withColumn("pd", pd)
        .drop(*fits_df.columns)
    )


def _level_effects(features: Features, slopes: Column) -> list[Column]:
    return [
        F.coalesce(F.get(slopes, index + len(features.numeric)), F.lit(0.0))
        for index in features.active
    ]


class _NewtonSolver:
    """Optimiser state for one fit. ``point`` holds the coefficients followed by the intercept."""

    def __init__(
        self, request: FitRequest, features: Features, moments: CellMoments
    ) -> None:
        self.features = features.names
        self.cells = list(request.cells)
        self.class_sizes = moments.class_sizes(self.cells)
        if not all(self.class_sizes):
            raise ValueError(
                f"Cannot fit a default model: no training client has target {self.class_sizes.index(0)}"
            )
        self.means, self.scales = moments.scaling(self.cells)
        self.factors = (
            np.array([name not in request.without for name in self.features])
            / self.scales
        )
        weights = (
            sum(self.class_sizes) / (2 * np.array(self.class_sizes))
            if request.balanced
            else np.ones(2)
        )
        self.class_weights = request.loss_factor * weights

        n_numeric = len(features.numeric)
        n_features = len(self.features)
        indicators_by_frequency = n_numeric + np.argsort(
            -self.means[n_numeric:], kind="stable"
        )
        self.core = np.concatenate(
            [
                np.arange(n_numeric),
                indicators_by_frequency[:CORE_INDICATORS],
                [n_features],
            ]
        )
        self.rest = indicators_by_frequency[CORE_INDICATORS:]
        self.sum_count = 1 + (n_features + 1) + len(self.rest) + len(self.core) ** 2

        weighted_goods, weighted_bads = self.class_weights * self.class_sizes
        self.point = np.append(
            np.zeros(n_features), np.log(weighted_bads / weighted_goods)
        )
        self.step = None
        self.gradient = None
        self.objective = np.inf
        self.finished = False
        self.history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_STEP_HISTORY_SIZE if len(self.rest) else 0
        )

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from ``point``, or backtrack by halving the last step if the objective increased."""
        penalty_mask = np.append(np.ones(len(self.features)), 0.0)
        (loss,), gradient, diagonal, hessian = np.split(
            sums, np.cumsum([1, len(self.point), len(self.rest)])
        )
        objective = loss + penalty_mask @ self.point**2 / 2
        if objective > self.objective * (1 + 1e-12):
            self.step = self.step / 2
            self.point = self.point + self.step
            return
        gradient = gradient + penalty_mask * self.point
        if self.step is not None:
            self.history.append((self.step, self.gradient - gradient))
        hessian = hessian.reshape(len(self.core), -1) + np.diag(penalty_mask[self.core])
        self.step, self.gradient, self.objective = (
            self._solve(gradient, hessian, diagonal + 1),
            gradient,
            objective,
        )
        self.point = self.point - self.step
        step_norm = np.abs(
            self.step * np.append(np.maximum(_RARE_SCALE / self.scales, 1), 1)
        ).max()
        self.finished = step_norm < (
            _STEP_TOLERANCE_WITHOUT_FULL_HESSIAN if len(self.rest) else _STEP_TOLERANCE
        )

    def fit(self) -> LogisticFit:
        *coefficients, intercept = self.point.tolist()
        means = self.means.tolist()
        scales = self.scales.tolist()
        return LogisticFit(
            self.features, means, scales, coefficients, intercept, self.class_sizes
        )

    def _solve(
        self, gradient: np.ndarray, hessian: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Run the L-BFGS two-loop recursion from the partial Hessian. With no history, this is a Newton step."""
        direction, alphas = gradient.copy(), []
        for step, gradient_delta in reversed(self.history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction -= alphas[-1] * gradient_delta
        direction[self.core] = np.linalg.solve(hessian, direction[self.core])
        direction[self.rest] /= diagonal
        for step, gradient_delta in self.history:
            direction += (
                alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
            ) * step
        return direction


def _loss_sums(design_df: DataFrame, solvers: Sequence[_NewtonSolver]) -> np.ndarray:
    """Compute one row per solver in a single pass: weighted loss, gradient, non-core diagonal and core Hessian."""
    solver_params = [
        (s.cells, s.means, s.factors, s.class_weights, s.point, s.core[:-1], s.rest)
        for s in solvers
    ]
    n_features = len(solvers[0].features)
    sum_count = solvers[0].sum_count

    # A closure over plain arrays is pickled by value, so executors need NumPy and Arrow but not this package.
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(solver_params), sum_count))
        for batch in batches:
            cell = batch["cell"].to_numpy()
            target = batch["target"].to_numpy()
            numeric = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            active = batch["active"].flatten().to_numpy().reshape(len(batch), -1)
            idx = np.where(active < 0, n_features, numeric.shape[1] + active)
            for total, (cells, *model_params) in zip(sums, solver_params):
                mask = np.isin(cell, cells)
                total += compute_loss_terms(
                    numeric[mask], idx[mask], target[mask], *model_params
                )
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

    def compute_loss_terms(
        numeric, idx, y, means, factors, class_weights, theta, core, non_core
    ) -> np.ndarray:
        """Compute one batch's loss terms. ``idx`` holds active indicators' feature indices (``n_features`` if none)."""

        def sum_by_feature(row_weights: np.ndarray) -> np.ndarray:
            level_sums = np.bincount(
                idx.ravel(), np.repeat(row_weights, idx.shape[1]), n_features + 1
            )
            return np.append(
                row_weights @ numeric, level_sums[numeric.shape[1] : n_features]
            )

        slopes = theta[:-1] * factors
        z = (
            theta[-1]
            - slopes @ means
            + numeric @ slopes[: numeric.shape[1]]
            + np.append(slopes, 0)[idx].sum(axis=1)
        )
        weight = class_weights[y]
        softplus = np.logaddexp(0, z)
        pd = np.exp(z - softplus)
        residual = weight * (pd - y)
        curvature = weight * pd * (1 - pd)
        gradient = np.append(
            (sum_by_feature(residual) - means * residual.sum()) * factors,
            residual.sum(),
        )
        diagonal = (
            (1 - 2 * means) * sum_by_feature(curvature) + means**2 * curvature.sum()
        ) * factors**2
        x_core = np.column_stack(
            [numeric, (idx[:, :, None] == core[numeric.shape[1] :]).any(axis=1)]
        )
        root = (
            np.column_stack([(x_core - means[core]) * factors[core], np.ones(len(y))])
            * np.sqrt(curvature)[:, None]
        )
        return np.concatenate(
            [
                [weight @ (softplus - y * z)],
                gradient,
                diagonal[non_core],
                (root.T @ root).ravel(),
            ]
        )

    df = (
        design_df.mapInArrow(sum_batches, "slot long, value double")
        .groupBy("slot")
        .agg(F.sum("value").alias("value"))
    )
    return df.toArrow().sort_by("slot")["value"].to_numpy().reshape(len(solvers), -1)
