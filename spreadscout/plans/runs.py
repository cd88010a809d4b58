"""Batch run context and resumable pipeline stages."""

import logging
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import wraps
from typing import Concatenate, ParamSpec, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from spreadscout.settings import Settings
from spreadscout.sources import feeds, filesystem
from spreadscout.sources.intake import claim_new_files
from spreadscout.sources.landing import Landing
from spreadscout.sources.tables import Commit
from spreadscout.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Options = ParamSpec("Options")


@dataclass(frozen=True)
class Run:
    """A batch run over the landed files. Restarting with the same `run_id` resumes it.

    Settings are persisted when the first stage starts. Different settings are rejected after that.
    """

    run_id: str
    landing: Landing
    warehouse: Warehouse
    settings: Settings
    stage_name: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.run_id):
            raise ValueError(
                f"A run id must be usable as a folder name, unlike {self.run_id!r}"
            )

    @classmethod
    def resumed(
        cls, run_id: str, landing: Landing, warehouse: Warehouse, defaults: Settings
    ) -> Self:
        """Return the run with its persisted settings, or with `defaults` if it is new."""
        run = cls(run_id, landing, warehouse, defaults)
        return replace(run, settings=warehouse.stored_settings(run.folder) or defaults)

    @property
    def folder(self) -> str:
        """The directory that holds the run's settings and stage completion markers."""
        return f"{self.warehouse.root}/_runs/{self.run_id}"

    @property
    def commit(self) -> Commit:
        """The commit ID that makes the current stage's appends idempotent across retries."""
        return Commit(f"{self.run_id}/{self.stage_name}")

    def sound_files(
        self, feed: feeds.Feed, files_df: DataFrame | None = None
    ) -> AbstractContextManager[DataFrame]:
        """Quarantine the feed's invalid files and return the valid ones as a context manager.

        Validates `files_df` if given, otherwise all of the feed's landed files.
        """
        if files_df is None:
            files_df = feeds.ensure_parallelism(self.landing.files(feed.layout))
        return feeds.screened(files_df, feed, self.warehouse, self.commit)

    def files_to_append(self, feed: feeds.Feed) -> AbstractContextManager[DataFrame]:
        """Like `sound_files`, but limited to new files if `settings.new_files_only` is set."""
        files_df = feeds.ensure_parallelism(self.landing.files(feed.layout))
        if self.settings.new_files_only:
            files_df = claim_new_files(
                files_df, self.warehouse, feed.layout.name, self.commit
            )
        return self.sound_files(feed, files_df)


def stage(
    job: Callable[Concatenate[Run, Options], None],
) -> Callable[Concatenate[Run, Options], None]:
    """Decorate `job` to write a completion marker on success and be skipped later in the same run.

    A stage calls its upstream stages directly. An interrupted stage reruns from the beginning.
    """

    @wraps(job)
    def run_once(run: Run, *args: Options.args, **kwargs: Options.kwargs) -> None:
        spark, name = run.warehouse.spark, job.__name__
        run.warehouse.hold_to_settings(run.folder, run.settings)
        marker_path = f"{run.folder}/{name}.done"
        if filesystem.exists(spark, marker_path):
            log.info("Run %s: %s is done already", run.run_id, name)
            return
        job(replace(run, stage_name=name), *args, **kwargs)
        filesystem.create_text(spark, marker_path, "")
        log.info("Run %s: finished %s", run.run_id, name)

    return run_once


def run_stages_in_parallel(run: Run, *stages: Callable[[Run], None]) -> None:
    """Run stages concurrently, waiting for all of them to finish before raising any error.

    The stages must write to different tables.
    """
    spark = run.warehouse.spark
    with ThreadPoolExecutor(len(stages)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(job), run)
            for job in stages
        ]
    for future in futures:
        future.result()
