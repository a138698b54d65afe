"""Exceptions raised when a load is rejected or fails."""


class LoadRefused(ValueError):
    """The request or its batch is invalid. The table is unchanged."""


class InvalidRunIdError(LoadRefused):
    """The run ID cannot be used in a directory name."""


class EmptyBatchError(LoadRefused):
    """The batch has no rows to publish."""


class InvalidEventTimeError(LoadRefused):
    """The batch has rows whose event time cannot be mapped to a date partition."""


class OutOfOrderError(LoadRefused):
    """An appended batch does not come after the existing data, or a run is not the latest."""


class RuleMismatchError(LoadRefused):
    """The table was written with a different session gap, time zone or storage format."""


class UnfinishedRun(RuntimeError):
    """Another run was interrupted while replacing partitions; rerun it or roll it back first."""


class CheckFailed(RuntimeError):
    """The written data failed validation."""
