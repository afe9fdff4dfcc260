"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyhouse.sources.files import Folder


@contextmanager
def stopped_at(table: str, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before a commit to ``table``, or just after it if ``committed`` is true."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.endswith(f"/{table}")
        if committed or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield
