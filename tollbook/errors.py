"""Exceptions that abort a job before it publishes any output."""


class TollbookError(Exception):
    """Base class for all Tollbook exceptions."""


class DataError(TollbookError):
    """The data violates a constraint and the job cannot continue."""


class OptionError(TollbookError, ValueError):
    """A job option has an invalid value."""


class StorageError(TollbookError):
    """A storage location cannot be used for the requested operation."""


class StatementError(TollbookError):
    """A statement in a SQL script failed. `number` and `line` are both 1-based."""

    def __init__(self, number: int, line: int, reason: object):
        super().__init__(f"statement {number}, on line {line}, failed: {reason}")
        self.number, self.line = number, line
