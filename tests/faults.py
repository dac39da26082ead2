"""Fault injection helpers for crashing a job at a chosen point."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at_call(owner, name, *numbers):
    """Patch ``owner.name`` to raise on the given 1-based call numbers. Other calls pass through."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) in numbers:
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_fault):
        yield


def remove_last_commit(checkpoint):
    """Delete each commit log's latest entry to simulate a crash just before the batch commits."""
    for commit_log in Path(checkpoint).rglob("commits"):
        last_batch_id = max(int(entry.name) for entry in commit_log.glob("[0-9]*"))
        for entry in commit_log.iterdir():
            if entry.name.strip(".").split(".")[0] == str(last_batch_id):
                entry.unlink()
