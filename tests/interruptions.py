"""Fault injection helpers that fail a job after it writes files but before it commits."""

import pytest

from pricetide.sources.store import TableStore


class Stopped(Exception):
    """Simulates a crash of the process running a job."""


def inject_commit_failure(
    monkeypatch: pytest.MonkeyPatch, store: TableStore, commit_number: int
) -> None:
    """Make the store fail on commit ``commit_number``, where 1 is the next commit."""
    original_publish = store.folder.publish_text
    attempts = []

    def publish_or_fail(name: str, text: str) -> None:
        attempts.append(name)
        if len(attempts) == commit_number:
            raise Stopped
        original_publish(name, text)

    monkeypatch.setattr(store.folder, "publish_text", publish_or_fail)


def reopen_store(store: TableStore) -> TableStore:
    """Open a new store on the same folder to simulate a process restart."""
    return TableStore(store.spark, store.folder.path)
