"""Exceptions that callers are expected to handle."""


class SpillwattError(Exception):
    """Base class for all spillwatt exceptions."""


class UnknownDatasetError(SpillwattError):
    """The requested dataset name is not registered."""


class MissingDataError(SpillwattError):
    """A table or dataset that the job needs has not been loaded."""


class QualityError(SpillwattError):
    """The mart failed one or more data-quality checks."""
