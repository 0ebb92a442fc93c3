"""Helpers for injecting failures at commit boundaries and measuring how much work is repeated."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from unittest import mock

from plaudit.sources.files import Location


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


@contextmanager
def _crash_at_marker(after: int, once_written: bool):
    original_create = Location.create
    call_counter = count()

    def create_or_crash(path: Location) -> None:
        should_fail = next(call_counter) == after
        if once_written or not should_fail:
            original_create(path)
        if should_fail:
            raise InjectedFailure("made-up failure")

    with mock.patch.object(Location, "create", create_or_crash):
        yield


def crash_before_marker(after: int = 0):
    """Let ``after`` commits succeed, then fail once the next has written its data files but not its marker."""
    return _crash_at_marker(after, once_written=False)


def crash_after_marker(after: int = 0):
    """Let ``after`` commits succeed, then fail immediately after the next writes its marker."""
    return _crash_at_marker(after, once_written=True)


class CountingModel:
    """A frozen model wrapper that counts the rows passed to ``score``."""

    def __init__(self, model):
        self._model = model
        self._counts = []

    @property
    def n_scored(self):
        return sum(self._counts)

    def score(self, reviews):
        self._counts.append(reviews.count())
        return self._model.score(reviews)
