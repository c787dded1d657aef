"""Fault injection for crash recovery tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from moundcast.storage.journal import Journal


@contextmanager
def stopped_before_its_record() -> Iterator[None]:
    """Simulate a crash after the block writes its data but before it appends to the commit log."""
    with patch.object(Journal, "append", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield
