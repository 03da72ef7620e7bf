"""Errors that callers are expected to handle."""


class MissingTableError(FileNotFoundError):
    """Raised when a table required by a query or job does not exist."""

    def __init__(self, name: str, path: str):
        super().__init__(f"table '{name}' is missing: nothing is stored at {path}")
        self.name = name


class NoInputError(RuntimeError):
    """Raised when a load finds no readable files. Existing tables are left unchanged."""


class InvalidQueryError(ValueError):
    """Raised when a quote query has invalid arguments."""
