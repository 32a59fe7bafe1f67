"""Checkpoint a run's completed steps and record alerts for its failures."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from tripmart.storage.folder import Folder
from tripmart.storage.table import Table, Version

log = logging.getLogger(__name__)


class RunJournal:
    """Persistent state for one run. Reopening the journal resumes the run where it stopped."""

    def __init__(
        self, steps_folder: Folder, alerts_folder: Folder, parameters: Mapping[str, str]
    ) -> None:
        self._steps = steps_folder
        self._alerts = alerts_folder
        self._parameters = dict(parameters)

    def finished_steps(self) -> dict[str, dict[str, Any]]:
        """Return the record of each completed step, keyed by step name."""
        return {
            step_name: self._steps.read_record(step_name)
            for step_name in self._steps.record_names()
        }

    def is_finished(self, step_name: str) -> bool:
        return self._steps.read_record(step_name) is not None

    def step(
        self, step_name: str, step_fn: Callable[[], Mapping[str, Any]]
    ) -> dict[str, Any]:
        """Call `step_fn` unless this run already completed the step, and return the step's record.

        On failure, an alert is recorded, the exception is re-raised and the step stays incomplete.
        """
        if record := self._steps.read_record(step_name):
            log.info("%s is already finished", step_name)
            return record
        with self.alerting(step_name):
            record = {**step_fn(), "finished_at": datetime.now(UTC).isoformat()}
            self._steps.create_record(step_name, record)
        log.info("%s finished: %s", step_name, record)
        return record

    def table_step(
        self, step_name: str, table: Table, write_fn: Callable[[], Version]
    ) -> Version:
        """Run a step that writes `table`. A restart returns this run's version, not a later one."""

        def write_table() -> dict[str, Any]:
            version = write_fn()
            return {
                "table": table.name,
                "version": version.number,
                "rows": version.row_count(),
            }

        return table.version(self.step(step_name, write_table)["version"])

    @contextmanager
    def alerting(self, step_name: str) -> Iterator[None]:
        """Record an alert for any exception raised in the block, then re-raise it."""
        try:
            yield
        except Exception as error:
            self._alert(step_name, error)
            raise

    def _alert(self, step_name: str, error: Exception) -> None:
        """Write an alert to its own file, since object stores don't support appends."""
        now = datetime.now(UTC)
        alert = {
            "time": now.isoformat(),
            "step": step_name,
            "parameters": self._parameters,
            "error": f"{type(error).__name__}: {error}",
        }
        log.error("%s failed: %s", step_name, alert["error"])
        self._alerts.create_record(
            f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}", alert
        )
