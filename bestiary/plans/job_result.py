"""The result type that jobs return to their caller or scheduler."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


class JobFailed(RuntimeError):
    """Raised when a job runs to completion but reports data problems."""


@dataclass(frozen=True)
class JobResult:
    """A job's report, plus an error message for each problem that fails the run."""

    report: DataFrame
    problems: Sequence[str] = ()

    def raise_on_failure(self) -> None:
        if self.problems:
            raise JobFailed("; ".join(self.problems))
