"""Exceptions that callers can handle."""


class MissingInputError(FileNotFoundError):
    """A table, saved model or upstream stage's output does not exist."""


class SchemaError(ValueError):
    """A table is missing a required column or violates its key constraint."""


class SizeLimitError(ValueError):
    """Data that must fit in a single process exceeds its size limit."""
