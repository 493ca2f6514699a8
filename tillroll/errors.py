"""Exceptions raised by tillroll jobs."""


class TillrollError(Exception):
    """Base class for expected job errors."""


class ConstraintViolationError(TillrollError):
    """Rows violated a constraint and were not committed."""


class WriteConflictError(TillrollError):
    """A prepared write conflicts with the table's current state and must be prepared again."""


class IncompleteCommitError(TillrollError):
    """A table has a partially applied commit, so a read would return incomplete data."""
