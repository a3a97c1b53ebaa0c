"""Exceptions that jobs raise before writing any output."""


class JobError(Exception):
    """A job cannot run with the given input or settings."""


class MissingInputError(JobError, FileNotFoundError):
    """An input path does not exist."""


class SettingError(JobError, ValueError):
    """A job argument has an invalid value."""


class InvalidRecordsError(JobError, ValueError):
    """Some records are invalid, and the caller asked to fail rather than skip them."""


class EmptyClassError(JobError, ValueError):
    """Balancing or training found no safe or no ransomware records."""


class CheckpointMismatchError(JobError):
    """A stream's output is ahead of its checkpoint, so continuing would lose or duplicate rows."""

    def __init__(self, table: str):
        super().__init__(
            f"{table} was written by a stream with another progress folder"
        )


class LayoutError(JobError):
    """A table's file layout differs from the one the job writes, so writing to it would hide or lose rows."""


class ModelError(JobError, ValueError):
    """A saved model is missing, corrupt or of the wrong type."""
