"""The loan book, provisioned with a stored scorecard. This is the starting point for most queries."""

from pyspark.sql import DataFrame

from lossbook.operators.provisions import with_provisions
from lossbook.operators.scorecards import CHAMPION, Scorecards
from lossbook.operators.staging import get_elevated_client_stages
from lossbook.plans.provisioning import scorecard_exposures
from lossbook.session import run_concurrently
from lossbook.sources.inputs import InputReader


class Book(InputReader):
    """The input tables in a data directory, plus the scores and provisions derived from its scorecards."""

    def scorecards(self) -> Scorecards:
        """Load the stored scorecards."""
        return Scorecards.read(self.scorecard_terms())

    def scored(self) -> DataFrame:
        """Return applications with ``pd`` from the champion scorecard."""
        return self.scorecards().score(self.applications())

    def scored_by_all(self) -> DataFrame:
        """Return one row per application and scorecard, with ``model_name`` and ``pd``."""
        return self.scorecards().score_all(self.applications())

    def exposures(self, scorecard: str = CHAMPION) -> DataFrame:
        """Return applications with ``pd``, ``lgd`` and ``ead``."""
        return scorecard_exposures(
            self.applications(), self.scorecard_terms(), scorecard
        )

    def results(self) -> DataFrame:
        """Return exposures with their stage from payment history, expected loss and score."""
        exposures, stages = run_concurrently(
            self.spark,
            self.exposures,
            lambda: get_elevated_client_stages(self.loan_months()),
        )
        return with_provisions(exposures, stages)
