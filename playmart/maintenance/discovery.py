"""Incrementally discover and stage a feed's new files, at a cost proportional to the arrivals.

The feed's folder state is saved between polls, so that only new and changed folders are listed. It
is saved after their files are staged, so an interrupted run lists the same folders again and uses
the record of loaded files to determine what remains.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import functions as F

from playmart.maintenance.incremental import FILES_PER_LOAD, stage_listed_files
from playmart.scratch import Scratch
from playmart.sources.listing import FOLDER_COLUMNS, LISTED, list_feed
from playmart.tables import FEED_FOLDERS
from playmart.warehouse import Warehouse, new_load_id


@dataclass(frozen=True)
class DiscoveryResult:
    """The number of `folders` in a feed, how many were `listed`, and the resulting `loads`."""

    folders: int
    listed: int
    loads: list[str]


def stage_arrivals(
    warehouse: Warehouse,
    uri: str,
    json_paths: Sequence[str],
    files_per_load: int = FILES_PER_LOAD,
    closed_after: timedelta | None = None,
) -> DiscoveryResult:
    """Stage the log files added under `uri` since the last poll and record delivery receipts.

    Files must appear atomically, e.g. by rename. Files overwritten in place or added to a closed
    folder (see `list_feed`) are left to `stage_new_files`, which does a full listing.
    """
    warehouse.create(FEED_FOLDERS)
    previous_loads = warehouse.loads(FEED_FOLDERS)
    known_folders = warehouse.read(FEED_FOLDERS, previous_loads[-1:])
    is_current_feed = F.col("feed") == uri
    with Scratch(warehouse.spark) as scratch:
        previous_folders = (
            known_folders.filter(is_current_feed) if previous_loads else None
        )
        listing = list_feed(
            warehouse.spark, uri, scratch, previous_folders, closed_after
        )
        folder_counts = listing.folders.agg(
            F.count("*"), F.count_if(F.col("kind") == LISTED)
        )
        n_folders, n_listed = folder_counts.first()
        if n_folders and not n_listed and listing.files.isEmpty():
            return DiscoveryResult(n_folders, n_listed, [])
        loads = stage_listed_files(
            warehouse, listing, json_paths, files_per_load, receipts=True
        )
        current_folders = listing.folders.select(F.lit(uri), *FOLDER_COLUMNS)
        warehouse.append(
            FEED_FOLDERS,
            known_folders.filter(~is_current_feed).union(current_folders),
            new_load_id(),
        )
    warehouse.drop_loads(FEED_FOLDERS, previous_loads)
    return DiscoveryResult(n_folders, n_listed, loads)
