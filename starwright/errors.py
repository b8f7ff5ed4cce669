"""Exceptions that abort a job before it publishes any output."""


class WarehouseError(RuntimeError):
    """Base class for job failures caused by the data rather than by the code."""


class NotBuiltError(WarehouseError):
    """Raised when a required table or model does not exist."""


class IntegrityError(WarehouseError):
    """Raised when written data fails a key or row count check."""


class ConflictError(WarehouseError):
    """Raised when the warehouse has been modified since the snapshot the job started from."""
