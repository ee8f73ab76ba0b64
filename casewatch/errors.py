"""Custom exceptions raised by the library."""


class BusinessError(Exception):
    """Raised for invalid input or an invalid request. Never retried, since a retry cannot fix it."""


class SchemaError(BusinessError):
    """Raised when a declared column is missing from a source or has the wrong type."""


class IncompleteOutputError(Exception):
    """Raised when reading a folder that has not been completely written."""


class TooManyFailuresError(Exception):
    """Raised when a run has exhausted all retry attempts."""
