"""Test helper that simulates a job crashing before it publishes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from reelmart.sources.publishing import DraftVersion


@contextmanager
def stopped_before_publishing(folder_name: str = "") -> Iterator[None]:
    """Inject a failure after a job writes its tables but before it publishes, and expect it."""
    original_publish = DraftVersion.publish

    def fail_or_publish(draft: DraftVersion, **labels):
        if draft.output.path.endswith(folder_name):
            raise InterruptedError("stopped by the test")
        return original_publish(draft, **labels)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(DraftVersion, "publish", fail_or_publish)
        yield
