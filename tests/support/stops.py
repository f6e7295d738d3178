"""Simulate a job crash by injecting a failure at a chosen step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the nth call to a method and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield
