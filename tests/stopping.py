"""Fault injection: fail a job after it writes its data files but before it commits them."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from storepulse.sources import folders


class Stop(Exception):
    """Simulates a node failure or a killed job."""


@contextmanager
def stop_at_write(number: int, table: str = "") -> Iterator[None]:
    """Fail the ``number``-th write, counting only those whose path contains ``table``."""
    original_touch = folders.touch
    write_counter = count(1)

    def touch_or_fail(spark, path, *args):
        if table in path and next(write_counter) == number:
            raise Stop(path)
        original_touch(spark, path, *args)

    with patch.object(folders, "touch", touch_or_fail):
        yield
