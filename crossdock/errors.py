"""Exceptions raised by Crossdock jobs."""


class CrossdockError(Exception):
    """Base class for all Crossdock exceptions."""


class InvalidInputError(CrossdockError, ValueError):
    """An argument, setting or input is invalid. Raised before anything is written."""


class LoadError(CrossdockError):
    """Some deliveries failed to load. Their existing rows are preserved; all others were loaded."""


class ReconciliationError(CrossdockError):
    """A job's output doesn't reconcile with its input."""


class ConcurrentModificationError(CrossdockError):
    """Another job modified the same output concurrently. The failed job can be retried."""
