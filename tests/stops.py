"""Fault injection helpers that simulate a job crash at a chosen point."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from threadtone.sources.files import Location


@contextmanager
def stop_before_publishing(name: str, skip: int = 0):
    """Inject and expect a failure just before publishing to a path that contains ``name``.

    The data is already written at that point, so it is left uncommitted. The first ``skip``
    matching publishes succeed.
    """
    original_move_to = Location.move_to
    match_counter = count()

    def move_or_fail(source, target):
        if name in target.path and next(match_counter) == skip:
            raise OSError("staged stop")
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_fail):
        with pytest.raises(Exception, match="staged stop"):
            yield


def get_file_mtimes(folder):
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
