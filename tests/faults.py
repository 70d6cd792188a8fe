"""Fault injection that fails a job after its files are written but before they are committed."""

from unittest import mock

from tallyhouse.storage.files import SessionFiles


class Stopped(Exception):
    """Raised to simulate a killed process."""


def fail_before_commit(table=""):
    """Return a context manager that fails commits for tables whose path contains `table`."""
    original_touch = SessionFiles.touch

    def touch_or_fail(files, path):
        if table in path:
            raise Stopped(path)
        original_touch(files, path)

    return mock.patch.object(SessionFiles, "touch", touch_or_fail)
