"""Exceptions that callers are expected to catch."""


class QualityGateError(RuntimeError):
    """A data quality gate failed, so downstream jobs must not run."""

    PREFIX = "DQ FAIL: "

    def __init__(self, failures: str):
        super().__init__(self.PREFIX + failures)


class NotConvergedError(RuntimeError):
    """An iterative graph algorithm did not converge within its iteration limit."""

    def __init__(self, max_sweeps: float):
        super().__init__(f"No fixed point was reached within {max_sweeps} sweeps.")


class SingleClassError(ValueError):
    """All accounts in the training data have the same label."""


class LoadChangedError(ValueError):
    """A previously applied daily load was resubmitted with different rows while corrections were disabled."""


class ReleaseError(RuntimeError):
    """A release does not exist or could not be completed. The last completed release remains current."""
