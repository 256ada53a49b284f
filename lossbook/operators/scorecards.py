"""Scoring with manually defined scorecards.

The terms are maintained by hand. Terms on the same column are summed, so each scorecard compiles to one short
column expression. Scoring needs no join or shuffle and reads only the weighted columns.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lossbook.functions.numeric import sigmoid, sql_double
from lossbook.operators.frames import explode_named_values
from lossbook.sources.schemas import APPLICATIONS

CHAMPION = "champion"
CHALLENGER = "challenger"
LEGACY = "legacy"

_NUMERIC_COLUMNS = frozenset(
    field.name for field in APPLICATIONS if isinstance(field.dataType, NumericType)
)


class Term(NamedTuple):
    """A weight on an application column. ``fill_value`` is used when the value is null or the column is missing."""

    feature: str
    weight: float
    fill_value: float


@dataclass(frozen=True)
class Scorecards:
    """Scorecard terms, keyed by model name."""

    terms: Mapping[str, Sequence[Term]]

    @classmethod
    def read(cls, scorecard_terms: DataFrame) -> Self:
        """Load the term table. Terms are summed in ``term_id`` order, so scores are bit-for-bit reproducible."""
        terms = defaultdict(list)
        for row in sorted(scorecard_terms.collect(), key=lambda row: row.term_id):
            terms[row.model_name].append(Term(row.feature, row.weight, row.fill_value))
        return cls(dict(terms))

    def log_odds(self, applications: DataFrame, model_name: str = CHAMPION) -> Column:
        """Return the log-odds of default for each row of ``applications`` under the given scorecard."""
        if model_name not in self.terms:
            raise ValueError(
                f"There is no scorecard named {model_name!r}; found {sorted(self.terms)}"
            )
        available_cols = _NUMERIC_COLUMNS.intersection(applications.columns)
        weights = defaultdict(float)
        weighted_fills = defaultdict(float)
        for term in self.terms[model_name]:
            column = term.feature if term.feature in available_cols else "NULL"
            weights[column] += term.weight
            weighted_fills[column] += term.weight * term.fill_value
        term_exprs = [
            f"coalesce({sql_double(weights[c])} * double({c}), {sql_double(weighted_fills[c])})"
            for c in weights
        ]
        return F.expr(" + ".join(term_exprs))

    def pd(self, applications: DataFrame, model_name: str = CHAMPION) -> Column:
        """Return the probability of default for each row of ``applications`` under the given scorecard."""
        return sigmoid(self.log_odds(applications, model_name))

    def score(self, applications: DataFrame, model_name: str = CHAMPION) -> DataFrame:
        """Add a ``pd`` column using the given scorecard."""
        return applications.withColumn("pd", self.pd(applications, model_name))

    def score_all(self, applications: DataFrame) -> DataFrame:
        """Return one row per application and scorecard, with ``model_name`` and ``pd`` added."""
        if not self.terms:
            raise ValueError("There are no scorecards")
        pd_by_model = {
            model_name: self.pd(applications, model_name) for model_name in self.terms
        }
        return applications.select(
            "*", explode_named_values(pd_by_model, "model_name", "pd")
        )
