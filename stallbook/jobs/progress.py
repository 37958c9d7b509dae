"""Progress tracking that lets jobs resume after an interruption and skip days already processed."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from itertools import dropwhile

from stallbook.sources.files import format_partition_date, parse_partition_date
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], object]]
StepListener = Callable[[str], None]


class JobStopped(Exception):
    """Raised when a job is deliberately stopped between steps. The next run resumes it."""


def stop_after(last_step: str) -> StepListener:
    """Return a listener that stops a job after `last_step`, for inspecting state or testing recovery."""

    def on_step_completed(step: str) -> None:
        if step == last_step:
            raise JobStopped(f"stopped after step '{step}'")

    return on_step_completed


def run_resumably(
    warehouse: Warehouse,
    job: str,
    markers: Mapping[date, str | None],
    build_steps: Callable[[list[date]], Steps],
    rerun: bool = False,
    after_step: StepListener | None = None,
) -> None:
    """Resume any interrupted run, then run the job's steps from the first incomplete day onward.

    Completion is tracked per input marker, so a day without input is never marked complete. Days after an incomplete
    day are reprocessed because they depend on it. Steps must be idempotent, since a run can be interrupted after a
    step finishes but before its progress is saved.

    Args:
        markers: maps each run day to a string that changes with its input, or None if it has no input.
        build_steps: returns the ordered, named steps that process a list of days together.
        rerun: process all days, even those whose input is unchanged or has since been removed.
        after_step: callback invoked with the name of each completed step.
    """
    state = warehouse.notes(job)

    def complete_pending_run() -> None:
        pending_days = sorted(state.content["open"])
        for name, step in build_steps(
            [date.fromisoformat(day) for day in pending_days]
        ).items():
            if name not in state.content["steps_done"]:
                log.info(
                    "%s: %s, %s to %s", job, name, pending_days[0], pending_days[-1]
                )
                step()
                state.save(
                    {
                        **state.content,
                        "steps_done": [*state.content["steps_done"], name],
                    }
                )
                if after_step:
                    after_step(name)
        processed = state.content["finished"] | state.content["open"]
        state.save(
            {"finished": {day: marker for day, marker in processed.items() if marker}}
        )

    if "open" in state.content:
        complete_pending_run()
    finished = state.content.get("finished", {})
    to_process = sorted((str(day), marker) for day, marker in markers.items())
    if not rerun:
        candidates = (
            (day, marker) for day, marker in to_process if marker or day not in finished
        )
        to_process = list(
            dropwhile(lambda entry: entry in finished.items(), candidates)
        )
    if len(to_process) < len(markers):
        log.info(
            "%s: skipping %d days that were finished before",
            job,
            len(markers) - len(to_process),
        )
    if to_process:
        state.save({"finished": finished, "open": dict(to_process), "steps_done": []})
        complete_pending_run()


@contextmanager
def changed_days(
    warehouse: Warehouse, table: Table, job: str
) -> Iterator[set[date | None]]:
    """Yield the partition dates written or cleared since the job last exited this context successfully."""
    state = warehouse.notes(job)
    versions = table.versions()
    processed_versions = {
        parse_partition_date(name): version for name, version in state.content.items()
    }
    changed = {day for day, _ in processed_versions.items() ^ versions.items()}
    yield changed
    if changed:
        state.save(
            {format_partition_date(day): version for day, version in versions.items()}
        )
