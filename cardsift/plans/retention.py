"""Retention policy: expire superseded table versions so their storage can be reclaimed."""

from datetime import UTC, date, datetime
from itertools import pairwise

from cardsift.errors import UsageError
from cardsift.folders import get_folder_size
from cardsift.plans.run_report import RunReport, reporting
from cardsift.sinks.warehouse import Table

RETENTION_DAYS = 30


def clear_up(
    table: Table, keep_days: int = RETENTION_DAYS, as_of: date | None = None
) -> RunReport:
    """Expire versions superseded more than ``keep_days`` days before ``as_of`` (default: today).

    Folders referenced only by expired versions are no longer needed. Those written by the current run are deleted and
    reported as ``removed``. Folders from earlier runs are never deleted: every call reports them as ``removable``
    until external storage tooling cleans them up. The report includes both lists and their sizes in bytes.

    Live and retained data are never modified, nor are drafts, which may belong to a running load. A version is marked
    expired before its files are deleted and its metadata is dropped last, so an interrupted cleanup is safe to rerun.
    """
    with reporting("clear_up", table.name) as report:
        if keep_days < 0:
            raise UsageError("The days to keep cannot be negative")
        as_of, expired_numbers = as_of or datetime.now(UTC).date(), []
        for version, next_version in pairwise(table.versions()):
            if (
                as_of - date.fromisoformat(next_version.properties()["published_on"])
            ).days > keep_days:
                version.expire()
                expired_numbers.append(version.number)

        all_versions = table.known_versions()
        expired_versions = [
            version for version in all_versions if "expired" in version.properties()
        ]
        used_parts = {
            part
            for version in all_versions
            if version not in expired_versions
            for part in version.parts()
        }
        removed, removable = {}, {}
        for version in expired_versions:
            unused_folders = [
                f"{table.folder}/{part.path}"
                for part in version.parts()
                if part not in used_parts
            ]
            for folder in unused_folders:
                if (size := get_folder_size(table.spark, folder)) is not None:
                    (
                        removed
                        if table.own_folders.remove(table.spark, folder)
                        else removable
                    )[folder] = size
            if removable.keys().isdisjoint(unused_folders):
                version.forget()
        report.details = {
            "expired_versions": expired_numbers,
            "removed": sorted(removed),
            "bytes_freed": sum(removed.values()),
            "removable": sorted(removable),
            "bytes_removable": sum(removable.values()),
        }
    return report
