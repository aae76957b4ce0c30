"""Fault injection at specific points in a run."""

from contextlib import contextmanager

import pytest

from tallyhouse.sources.folder import HadoopDirectory


@contextmanager
def crash_at(table: str):
    """Inject a crash between writing and publishing the files of `table`, and assert the block raises."""
    original_publish = HadoopDirectory.publish_text

    def publish_or_crash(directory, name, text):
        if directory.path.endswith(f"/{table}"):
            raise OSError("simulated crash")
        original_publish(directory, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(HadoopDirectory, "publish_text", publish_or_crash)
        yield
