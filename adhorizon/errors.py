"""Exceptions for expected job failures."""


class NoDataError(FileNotFoundError):
    """No input data was found at the given path."""


class InvalidExportError(ValueError):
    """Exports cannot be loaded. The message lists every problem found."""


class ConcurrentChangeError(RuntimeError):
    """Another job modified the store concurrently. Nothing was committed, so it is safe to retry."""
