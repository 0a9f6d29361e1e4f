"""Exceptions for expected job failures. The CLI reports them without a stack trace."""


class TierlakeError(Exception):
    """Base class for all errors in this module."""


class UnknownRefError(TierlakeError):
    """No branch, tag or commit has the given name."""


class UnknownTableError(TierlakeError):
    """The table does not exist at the requested version."""


class CatalogConstraintError(TierlakeError):
    """The change would violate a catalog constraint, for example by moving a tag."""


class SchemaMismatchError(TierlakeError):
    """The data's columns or types do not match the table schema."""


class ConcurrentWriteError(TierlakeError):
    """Another job committed to the branch first; none of this job's changes became visible."""


class MergeConflictError(TierlakeError):
    """Both sides of a merge changed the same data and neither side is preferred."""


class QualityGateError(TierlakeError):
    """Data failed the quality checks required for a write or merge."""


class SpecError(TierlakeError):
    """An ingestion spec is incomplete or inconsistent."""


class MalformedFileError(TierlakeError):
    """A file's columns do not match the declared schema, or its record boundaries cannot be determined."""


class ExpiredVersionError(TierlakeError):
    """The version is outside the retention period, and some of its rows may have been archived."""
