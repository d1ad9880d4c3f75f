"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    def __str__(self) -> str:
        return "stopped by the test"


@contextmanager
def stop_at(owner: type, method: str, intercept: Callable) -> Iterator[None]:
    """Call `intercept(original, *args)` before the method and expect an `InjectedFailure`."""
    original = getattr(owner, method)

    def wrapper(*args):
        intercept(original, *args)
        return original(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=str(InjectedFailure())
    ):
        patch.setattr(owner, method, wrapper)
        yield
