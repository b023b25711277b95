"""Checkpoint multi-stage jobs so they can resume after an interruption."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from pricetide.sources.store import PENDING_SUFFIX, TableStore

log = logging.getLogger(__name__)

PROGRESS_METADATA_KEY = "unfinished_run"


class StagingStore:
    """A ``TableStore`` wrapper that stages writes, hiding them from readers until published."""

    def __init__(self, store: TableStore):
        self._store = store
        self.spark = store.spark
        self.transaction = store.transaction

    def read(self, name: str) -> DataFrame:
        return self._store.read(name + PENDING_SUFFIX)

    def location(self, name: str) -> str:
        return self._store.location(name + PENDING_SUFFIX)

    def replace(self, name: str, df: DataFrame, **options) -> DataFrame:
        return self._store.replace(name + PENDING_SUFFIX, df, **options)

    def set_note(self, name: str, value) -> None:
        self._store.set_note(name + PENDING_SUFFIX, value)


def run_stages(
    store: TableStore, run_key: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run the stages in order, committing each stage's tables together with a progress checkpoint.

    ``run_key`` identifies the job, its inputs and its settings. If the last run had the same key
    and was interrupted, its completed stages are skipped. Otherwise, all stages are run.
    """
    progress = store.note(PROGRESS_METADATA_KEY)
    completed_stages = (
        progress["finished"] if progress and progress["run"] == run_key else []
    )
    for stage_name, stage_fn in stages.items():
        if stage_name in completed_stages:
            log.info("stage %s is already finished", stage_name)
            continue
        completed_stages = [*completed_stages, stage_name]
        progress = (
            {"run": run_key, "finished": completed_stages}
            if len(completed_stages) < len(stages)
            else None
        )
        with store.transaction():
            stage_fn()
            store.set_note(PROGRESS_METADATA_KEY, progress)
        log.info("stage %s finished", stage_name)


def has_unfinished_run(store: TableStore) -> bool:
    """Return whether the store has a partially completed run."""
    return store.note(PROGRESS_METADATA_KEY) is not None
