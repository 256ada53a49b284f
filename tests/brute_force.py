"""Single-machine reference implementations for results that cannot be expressed in SQL."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas

from lossbook.sources.csv_records import CsvLayout
from lossbook.sources.schemas import CATEGORY_INPUTS, CLIENT, NUMERIC_INPUTS


def read_table(data_dir: str, name: str) -> pandas.DataFrame:
    return pandas.read_parquet(f"{data_dir}/{name}.parquet")


def split_fields(line: str) -> list[str] | None:
    """Split a CSV line into fields one character at a time. Return None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def parse_field(text: str, data_type: str) -> str | float | None:
    """Parse a field as ``data_type``. Raise ValueError if it is invalid or out of range."""
    if text in ("", "NA", "NaN"):
        return None
    if data_type == "string":
        return text
    if text.startswith("+") or set(text) - set("0123456789+-.eE"):
        raise ValueError(text)
    value = float(text) if data_type == "double" else int(text)
    limit = {"int": 2**31, "bigint": 2**63, "double": math.inf}[data_type]
    if value == -math.inf or not -limit <= value < limit:
        raise ValueError(text)
    return value


class ValidatedLine(NamedTuple):
    verdict: str
    bad_column: str | None = None
    values: tuple = ()


def validate_line(text: str, layout: CsvLayout) -> ValidatedLine:
    fields, values = split_fields(text), []
    if fields is None or len(fields) != len(layout.fields):
        return ValidatedLine("malformed")
    for column, field in zip(layout.schema, fields):
        try:
            value = parse_field(field, column.dataType.simpleString())
        except ValueError:
            return ValidatedLine("invalid", column.name)
        if (value is None and column.name in layout.required) or (
            column.name == "target" and value not in (0, 1)
        ):
            return ValidatedLine("invalid", column.name)
        values.append(value)
    return ValidatedLine("loaded", values=tuple(values))


def judge_lines(lines: pandas.DataFrame, layout: CsvLayout) -> pandas.DataFrame:
    """Validate the lines and add ``verdict``, ``bad_column`` and typed ``values`` columns."""
    lines = lines.sort_values("line_id", ignore_index=True)
    seen_keys = set()
    results = []
    for line in lines.itertuples():
        result = (
            ValidatedLine("header")
            if line.line_no == 1
            else validate_line(line.line_text, layout)
        )
        if layout.unique and result.verdict == "loaded":
            key = result.values[0]
            result = ValidatedLine("surplus") if key in seen_keys else result
            seen_keys.add(key)
        results.append(result)
    return lines.join(pandas.DataFrame(results))


def with_folds(applications: pandas.DataFrame) -> pandas.DataFrame:
    """Index and sort applications by client and add a stratified ``fold`` column. Fold 0 is the test set."""
    clients = applications.set_index(CLIENT).sort_index()
    return clients.assign(fold=(clients.groupby("target").cumcount() + 1) % 5)


def build_feature_matrix(
    applications: pandas.DataFrame, book: pandas.DataFrame
) -> pandas.DataFrame:
    """Build the feature matrix for ``applications`` using the medians and category levels of ``book``."""

    def impute_inputs(df: pandas.DataFrame) -> pandas.DataFrame:
        inputs = (
            df[list(NUMERIC_INPUTS)]
            .astype(float)
            .fillna(book[list(NUMERIC_INPUTS)].astype(float).median())
        )
        return inputs.assign(
            credit_income_ratio=inputs.amt_credit
            / inputs.amt_income_total.replace(0, np.nan)
        )

    features = impute_inputs(applications).fillna(
        {"credit_income_ratio": impute_inputs(book).credit_income_ratio.median()}
    )
    features["age_years"] = -features.pop("days_birth") / 365
    features["years_employed"] = (-features.pop("days_employed")).clip(lower=0) / 365
    indicators = {
        f"{column}_{level}": (applications[column] == level).astype(float)
        for column in CATEGORY_INPUTS
        for level in sorted(book[column].dropna().unique())[1:]
    }
    return features.drop(columns="amt_credit").join(pandas.DataFrame(indicators))


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularised logistic regression, fitted iteratively using a fixed bound on the Hessian."""

    def __init__(
        self,
        features: pandas.DataFrame,
        target: pandas.Series,
        loss_factor: float = 0.1,
    ) -> None:
        self.means = features.mean()
        self.scales = features.std(ddof=0).where(features.nunique() > 1, 1.0)
        x, y = self._design(features), target.to_numpy()
        sample_weight = loss_factor * len(y) / (2 * np.bincount(y))[y]
        penalty = np.append(np.ones(features.shape[1]), 0)
        inverse_bound = np.linalg.inv(x.T * sample_weight @ x / 4 + np.diag(penalty))
        coef = np.zeros(x.shape[1])
        gradient = np.ones(x.shape[1])
        while np.abs(gradient).max() > 1e-8:
            gradient = (
                sample_weight * (1 / (1 + np.exp(-x @ coef)) - y)
            ) @ x + penalty * coef
            coef -= inverse_bound @ gradient
        self.coefficients = pandas.Series(coef, [*features.columns, "intercept"])

    def pd(self, features: pandas.DataFrame) -> pandas.Series:
        return pandas.Series(
            1 / (1 + np.exp(-self._design(features) @ self.coefficients.to_numpy())),
            features.index,
        )

    def _design(self, features: pandas.DataFrame) -> np.ndarray:
        return ((features - self.means) / self.scales).assign(intercept=1.0).to_numpy()


def fit_predict_pd(
    clients: pandas.DataFrame, features: pandas.DataFrame | None = None
) -> pandas.Series:
    """Fit a model on the training folds and predict every client's probability of default."""
    features = build_feature_matrix(clients, clients) if features is None else features
    return ReferenceLogisticRegression(
        features[clients.fold != 0], clients.target[clients.fold != 0]
    ).pd(features)


def auc(pd: Sequence[float], target: Sequence[int]) -> float:
    """Compute ROC AUC by comparing every defaulter with every non-defaulter."""
    pd, target = np.asarray(pd), np.asarray(target)
    return (np.sign(np.subtract.outer(pd[target == 1], pd[target == 0])).mean() + 1) / 2


def fit_isotonic(pd: pandas.Series, target: pandas.Series) -> pandas.Series:
    """Return the isotonic regression fit at each distinct PD, using the max-min formula over interval means."""
    groups = target.groupby(pd).agg(["sum", "size"])
    defaults, clients = (
        np.append(0, groups[name].cumsum()) for name in ("sum", "size")
    )
    fitted = [
        max(
            ((defaults[i:] - defaults[start]) / (clients[i:] - clients[start])).min()
            for start in range(i)
        )
        for i in range(1, len(groups) + 1)
    ]
    return pandas.Series(fitted, groups.index)
