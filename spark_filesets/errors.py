"""Exceptions raised when a job rejects an invalid or unsafe operation."""


class FilesetError(Exception):
    """Base class for this library's exceptions."""


class UnsafeChangeError(FilesetError):
    """The requested changes could lose data, or their result would depend on task order."""


class RootError(FilesetError):
    """A root is missing, overlaps another root or does not support a required operation."""


class RemovalRefusedError(FilesetError):
    """The job would delete files that this run did not create."""
