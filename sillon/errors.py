"""Errors that callers are expected to handle."""


class MissingDataError(RuntimeError):
    """Raised when an input, stored result or saved model is missing or incomplete."""
