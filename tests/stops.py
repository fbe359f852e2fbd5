"""Fault injection for interrupting a job at a chosen write step."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tierhouse import Warehouse


@contextmanager
def stopping_before(method: str, call: int = 1) -> Iterator[None]:
    """Expect the block to reach the warehouse's `method` for the `call`-th time, and fail it there."""
    original_method = getattr(Warehouse, method)
    call_counter = count(1)

    def failing_method(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError("stopped on purpose")
        return original_method(*args, **kwargs)

    expected_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped on purpose"
    )
    with patch.object(Warehouse, method, failing_method), expected_failure:
        yield
