"""Exceptions raised by the library. Each message explains how to fix the problem."""


class TxnLensError(Exception):
    """Base class for all exceptions in this module."""


class ConfigurationError(TxnLensError):
    """A required Spark configuration setting is missing."""


class SourceError(TxnLensError):
    """A source path does not exist or its contents cannot be loaded."""


class EmptyInputError(TxnLensError):
    """A job received no input rows."""


class MappingError(TxnLensError):
    """A mapping of columns to standard fields is contradictory or incomplete."""


class NotReadyError(TxnLensError):
    """A field required by an analysis is missing or has the wrong type."""


class FilterError(TxnLensError):
    """A filter's start month is after its end month."""


class QualityError(TxnLensError):
    """Cleaned rows failed a data quality check."""


class OutputError(TxnLensError):
    """A job's output path is already in use."""


class NarrationError(TxnLensError):
    """All requests to the language model failed."""
