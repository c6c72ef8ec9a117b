"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch


class Stopped(Exception):
    """Raised by a test to simulate a job crash."""


@contextmanager
def stopping(
    owner: type, method: str, when: Callable[..., bool], *, afterwards: bool = False
) -> Iterator[None]:
    """Patch a method to raise ``Stopped`` if its positional arguments satisfy ``when``.

    If ``afterwards`` is true, the original method runs before the exception is raised.
    """
    original = getattr(owner, method)

    def wrapper(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped(f"Stopped at {method}")

    with patch.object(owner, method, wrapper):
        yield
