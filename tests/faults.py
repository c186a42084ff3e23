"""Inject a fault at a chosen point in a job to simulate a node failure."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from wardledger.sources.files import Folder


@contextmanager
def stopped_before_publishing(table, version=None):
    """Inject a failure between writing and publishing the table, and assert the block raises."""
    original_create_text = Folder.create_text
    original_move_to = Folder.move_to

    def create_text_or_fail(folder, name, text):
        if folder.path.endswith(f"/{table}") and (
            version is None or f"0{version}." in name
        ):
            raise RuntimeError("stopped by the test")
        original_create_text(folder, name, text)

    def move_or_fail(folder, path):
        if path.endswith(f"/{table}") and "/draft-" in folder.path:
            raise RuntimeError("stopped by the test")
        original_move_to(folder, path)

    with patch.multiple(Folder, create_text=create_text_or_fail, move_to=move_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
