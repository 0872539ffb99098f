"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager

import pytest


@contextmanager
def expect_interruption(target, method_name, after=False):
    """Patch a method to raise on its first call and assert that the block fails with that error.

    If `after` is true, the original method runs before the error is raised.
    """
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(target, method_name, inject_failure)
        yield
