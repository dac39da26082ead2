"""Crash-safe replacement of a table's partitions.

Spark's own overwrite deletes the old files before the new ones are in place. Here the new
partitions are fully staged under the table's ``_drafts`` directory and then renamed into the table.
Replaced partitions are archived under ``_replaced``, which Spark ignores, until the table's owner
expires them. Only one job at a time may swap a table's partitions.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import UTC, datetime
from uuid import uuid4

from swipewatch.sources.files import HadoopFileSystem, parallel_for_each

_PENDING_SUFFIX = ".pending"


def _new_swap_name() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid4().hex[:12]}"


@dataclass(frozen=True)
class TableSwap:
    """A single resumable swap on the table at ``root``."""

    files: HadoopFileSystem
    root: str
    name: str = field(default_factory=_new_swap_name)

    @property
    def draft(self) -> str:
        """Staging directory for the new partitions."""
        return f"{self._workspace}/new"

    @property
    def archive(self) -> str:
        """Archive directory for the replaced partitions."""
        return f"{self.root}/_replaced/{self.name}"

    def commit(self, written: Collection[str], dropped: Collection[str] = ()) -> None:
        """Move ``written`` partitions from staging into the table and archive ``dropped`` ones."""
        plan = {
            "written": sorted(written),
            "dropped": sorted(set(dropped) - set(written)),
        }
        self.files.write_text(self._plan, json.dumps(plan))
        self.files.write_text(self._marker, "")
        self._carry_out()
        self.files.remove_own(self._marker)
        self.files.remove_own(self._workspace)

    def resume(self) -> None:
        """Complete a swap that an interrupted run committed but did not finish."""
        self._carry_out()
        self.files.move(self._marker, f"{self._workspace}/resumed")

    def _carry_out(self) -> None:
        """Apply the plan's remaining renames. Idempotent, so safe to retry from any point."""
        fs = self.files
        plan = json.loads(self.files.read_text(self._plan))

        def archive_partition(partition: str) -> None:
            if fs.exists(f"{self.root}/{partition}"):
                fs.move(f"{self.root}/{partition}", f"{self.archive}/{partition}")

        def publish_partition(partition: str) -> None:
            if fs.exists(f"{self.draft}/{partition}"):
                archive_partition(partition)
                fs.move(f"{self.draft}/{partition}", f"{self.root}/{partition}")

        parallel_for_each(publish_partition, plan["written"])
        parallel_for_each(archive_partition, plan["dropped"])

    @property
    def _workspace(self) -> str:
        return f"{self.root}/_drafts/{self.name}"

    @property
    def _plan(self) -> str:
        return f"{self._workspace}/plan.json"

    @property
    def _marker(self) -> str:
        return self._workspace + _PENDING_SUFFIX


def list_pending_swaps(fs: HadoopFileSystem, root: str) -> list[TableSwap]:
    markers = fs.find(f"{root}/_drafts", f"*{_PENDING_SUFFIX}")
    return [
        TableSwap(fs, root, marker.removesuffix(_PENDING_SUFFIX)) for marker in markers
    ]
