"""The errors with which a job stops on purpose."""


class JobError(Exception):
    """The base of all errors here."""


class MissingSourceError(JobError):
    """A source file, folder or topic does not exist."""


class IncompleteTableError(JobError):
    """A stored table is absent, or the run that wrote it did not finish."""


class UnmanagedDirectoryError(JobError):
    """A table's place is taken by a folder that this library did not write."""


class CheckpointMismatchError(JobError):
    """A live table and the saved progress of its stream do not belong together."""


class DataQualityError(JobError):
    """A strict job met data that a lenient one would repair or set aside."""


class SetupError(JobError):
    """The session lacks a setting without which the job cannot run on a cluster."""
