"""Custom exceptions and warnings raised by jobs."""

import warnings


class WardledgerError(Exception):
    """Base class of this library's errors."""


class SourceSchemaError(WardledgerError):
    """An input is missing required columns."""


class InvalidRowsError(WardledgerError):
    """Rows failed validation and the policy is to raise rather than quarantine."""


class TableStateError(WardledgerError):
    """A stored table is missing or inconsistent with its metadata."""


class ConvergenceWarning(UserWarning):
    """A model fit reached its iteration limit before converging."""


def warn_unconverged(model_name: str, max_iterations: int) -> None:
    """Warn that a fit did not converge within the iteration limit. Its result is still used."""
    warnings.warn(
        f"{model_name} has not converged in {max_iterations} steps",
        ConvergenceWarning,
        stacklevel=2,
    )
