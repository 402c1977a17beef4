"""Resumable end-to-end warehouse refresh, from source files to published marts."""

import hashlib
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import takewhile

from tillhouse.plans.gold import MARTS, Sink
from tillhouse.plans.ingest import FileCount, Source, FileSizing, ingest_sources
from tillhouse.plans.silver import build_silver
from tillhouse.sources.catalog import CatalogDatabase
from tillhouse.sources.filesystem import Journal

STAGES = ("ingest", "silver", *MARTS)

log = logging.getLogger(__name__)


def full_refresh(
    sources: Sequence[Source],
    raw_root: str,
    silver: CatalogDatabase,
    sink: Sink,
    load_date: date,
    until: str = STAGES[-1],
    spread: FileSizing = FileCount(),
) -> list[str]:
    """Run the stages in order through ``until`` and return the names of those that ran.

    Completed stages are recorded in a journal under ``raw_root``, and a failure stops the run. If the
    latest run is incomplete and had the same arguments, it is resumed; otherwise the refresh starts from
    the first stage. Every stage overwrites its output, so retrying a partially completed stage is safe.
    """
    if until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; expected one of {list(STAGES)}")
    jobs = {
        "ingest": partial(
            ingest_sources, silver.spark, sources, raw_root, load_date, spread
        ),
        "silver": partial(build_silver, raw_root, silver),
        **{mart: partial(publish, silver, sink) for mart, publish in MARTS.items()},
    }
    journal = Journal(silver.spark, f"{raw_root}/_refresh")
    completed = _resume_or_start(
        journal, _run_id(sources, silver, sink, load_date, spread)
    )
    pending = [
        stage for stage in STAGES[: STAGES.index(until) + 1] if stage not in completed
    ]
    for stage in pending:
        log.info("refresh of %s: starting %s", load_date, stage)
        jobs[stage]()
        journal.record(stage)
    return pending


def _run_id(
    sources: Sequence[Source],
    silver: CatalogDatabase,
    sink: Sink,
    load_date: date,
    spread: FileSizing,
) -> str:
    """Build a run ID from the arguments, hashing them so that no connection string is written to disk."""
    target = sink.name if isinstance(sink, CatalogDatabase) else sink.url
    arguments = repr((list(sources), silver.name, target, spread))
    return f"run-{load_date}-{hashlib.sha256(arguments.encode()).hexdigest()[:16]}"


def _resume_or_start(journal: Journal, run_id: str) -> list[str]:
    """Return the completed stages if ``run_id`` can be resumed; otherwise record a new run.

    The journal lists each run ID followed by that run's completed stages.
    """
    newest_first = journal.notes()[::-1]
    completed = list(takewhile(lambda entry: entry in STAGES, newest_first))
    if (
        newest_first
        and newest_first[len(completed)] == run_id
        and len(completed) < len(STAGES)
    ):
        return completed
    journal.record(run_id)
    return []
