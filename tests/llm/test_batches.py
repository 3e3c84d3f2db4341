"""Test input prefetching while a worker is stalled."""

from threading import Event

import pytest

from bestiary.llm import batches


def test_prefetches_input_while_consumer_is_stalled(monkeypatch):
    monkeypatch.setattr(batches, "STALL_SECONDS", 0.01)
    drained = Event()

    def generate_input():
        yield from range(4)
        drained.set()

    iterator = batches.prefetch_on_stall(generate_input())
    assert next(iterator) == 0 and drained.wait(10)
    assert list(iterator) == [1, 2, 3]


def test_read_error_propagates_to_consumer():
    with pytest.raises(ZeroDivisionError):
        list(batches.prefetch_on_stall(1 / n for n in (1, 0)))
