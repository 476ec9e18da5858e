"""Fault injection helpers that simulate an application crash at a chosen write."""

import pathlib
from contextlib import contextmanager

import pytest

from earshot.sources import versions


@contextmanager
def stop_at(table, number):
    """Inject and expect a failure after the given table version or step is written, before commit."""
    mark_complete = versions._mark_complete

    def failing_mark_complete(spark, folder):
        if f"/{table}/v{number:08d}-" in folder:
            pathlib.Path(folder, "_SUCCESS").unlink(missing_ok=True)
            raise RuntimeError("stopped on purpose")
        mark_complete(spark, folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(versions, "_mark_complete", failing_mark_complete)
        yield


def list_completed_writes(root_dir):
    """Return the directories of all committed versions under ``root_dir``."""
    return {marker.parent for marker in pathlib.Path(root_dir).rglob("_SUCCESS")}
