"""Exception types that callers can handle individually."""


class FunnelmillError(Exception):
    """Base class for all funnelmill exceptions."""


class InvalidParameter(FunnelmillError, ValueError):
    """A date, range or count passed to a job is invalid."""


class MissingSetting(FunnelmillError, ValueError):
    """A location required by the job is not configured."""


class SourceError(FunnelmillError):
    """A CRM table is missing or incomplete, or has a missing or incorrectly typed column."""


class TableSchemaMismatch(FunnelmillError):
    """The schema of a DataFrame or stored table does not match the table definition."""


class WriteRejected(FunnelmillError):
    """A batch violated a table constraint, so the table was left unchanged. ``audit`` holds the violation counts."""

    def __init__(self, message: str, audit=None):
        super().__init__(message)
        self.audit = audit


class WriteConflict(FunnelmillError):
    """A concurrent job modified the same table first. Nothing was committed; retry the job."""


class ErasureIncomplete(FunnelmillError):
    """Some of a person's data is still stored after erasure."""


class StreamClosed(FunnelmillError):
    """A stream received new data after its input was marked complete."""
