"""Errors that a caller can fix by correcting an argument, a sheet or a table."""


class InputError(ValueError):
    """Raised when an argument, file or table is invalid for the job."""


class SheetError(InputError):
    """Raised when a join sheet is invalid and cannot be built."""


class NoPartitionError(InputError):
    """Raised when a partitioned table has no valid partition to select as the latest."""
