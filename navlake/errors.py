"""Exceptions for expected job failures."""


class InputRefused(Exception):
    """Raised when a step's input is invalid. The step's target tables are left unchanged."""


class EmptyInputError(InputRefused):
    """Raised when the input is missing or contains no records."""


class UnknownBenchmarkError(InputRefused):
    """Raised when a required benchmark index is not registered."""


class RowCountMismatch(Exception):
    """Raised when the row count read back from a table differs from the number of rows written."""
