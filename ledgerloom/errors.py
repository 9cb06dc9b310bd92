"""Errors that callers are expected to handle."""


class LakeError(Exception):
    """Base class for rejected lake operations. The target table is left unchanged."""


class MissingSourceError(LakeError):
    """The landing zone has no folder or file for any of the sources."""


class MissingTableError(LakeError):
    """The table has no committed version."""


class UnknownVersionError(LakeError):
    """No table version exists for the requested version number or timestamp."""


class SchemaMismatchError(LakeError):
    """The input columns or types do not match the table schema."""


class AmbiguousMergeError(LakeError):
    """Multiple source rows match the same target row, making the merge nondeterministic."""


class ConcurrentCommitError(LakeError):
    """Another writer committed to the table first."""


class IntegrityError(LakeError):
    """A job's output failed its post-write validation."""
