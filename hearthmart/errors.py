"""Exceptions raised for invalid input data."""


class SchemaError(ValueError):
    """Raised when a source is missing a required column or has a column whose values cannot be parsed."""


class MalformedRowsError(ValueError):
    """Raised in strict mode for malformed rows that would otherwise be quarantined."""
