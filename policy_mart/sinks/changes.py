"""Tables kept as a log of changes, which several writers may extend at the same time.

A writer stores only its own rows, in a new folder, and then adds one entry to the log, which may hold
many changes with a version each. Only one writer can create the entry that follows the newest version,
and one that comes second takes the next versions, so no change is lost and versions have no gaps. A
change has a name; one whose name is in the log already adds nothing, so a load that stopped can simply
run again. Jobs, files and log entries grow with the loads and their rows, not with the changes in them.

Readers get the rows of all changes up to a version, each with the ``version`` that added it, and work
out themselves which rows still count. To spare them old changes, the rows that count can be merged
into one folder from time to time. That changes no result, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from policy_mart.sinks.shared_files import create_once, file_names, read_file

VERSION = "version"
#: The place of a row's change among those stored in one folder.
_PLACE = "_place"
_MERGED = ".merged.json"


@dataclass(frozen=True)
class Log:
    """A table at one version: the version that each named change made, and the folders with its rows.

    A folder has the versions of its changes by their places in it. Rows of a merged folder carry
    their versions themselves; it has None here.
    """

    version: int
    changes: dict[str, int]
    folders: dict[str, dict[int, int] | None]


def _entry(version: int, suffix: str = ".json") -> str:
    return f"{version:012d}{suffix}"


@dataclass(frozen=True)
class ChangeTable:
    """The table kept in the folder ``root``, with the columns of ``schema``."""

    spark: SparkSession
    root: str
    schema: T.StructType
    #: Entries never change, so each is read once.
    _entries: dict[str, dict] = field(default_factory=dict, init=False, repr=False, compare=False)

    def _read(self, name: str) -> dict:
        if name not in self._entries:
            self._entries[name] = json.loads(read_file(self.spark, f"{self.root}/log/{name}"))
        return self._entries[name]

    def log(self, version: int | None = None) -> Log:
        """The newest state, or that of an earlier ``version``; version 0 is the empty table."""
        names = [name for name in file_names(self.spark, f"{self.root}/log") if not name.startswith(".")]
        if version is not None:
            names = [name for name in names if int(name[:12]) <= version]
        merged = max((name for name in names if name.endswith(_MERGED)), default=None)
        changes, folders, newest = {}, {}, 0
        if merged:
            entry, newest = self._read(merged), int(merged[:12])
            changes, folders = dict(entry["changes"]), {entry["folder"]: None}
        for name in names:
            if not name.endswith(_MERGED) and int(name[:12]) > newest:
                entry = self._read(name)
                # Tables stored earlier have entries of a single change.
                added = entry["changes"] if "changes" in entry else [(entry["name"], 0)]
                for number, (change, place) in enumerate(added, int(name[:12])):
                    if version is None or number <= version:
                        changes[change] = folders.setdefault(entry["folder"], {})[place] = number
        return Log(max([newest, *changes.values()]), changes, folders)

    def rows(self, version: int | None = None) -> DataFrame:
        """The rows of all changes up to ``version``, with the version that added them."""
        folders = self.log(version).folders
        if not folders:
            return self.spark.createDataFrame([], T.StructType([*self.schema, T.StructField(VERSION, T.LongType())]))
        stored = T.StructType([*self.schema, T.StructField("_kept", T.LongType()), T.StructField(_PLACE, T.LongType())])
        rows = self.spark.read.schema(stored).parquet(*[f"{self.root}/{folder}" for folder in folders])
        rows = rows.withColumns({"_folder": F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2), _PLACE: F.coalesce(_PLACE, F.lit(0))})
        # One row for each change since the last merge.
        numbers = [(folder.rpartition("/")[2], place, number) for folder, places in folders.items() for place, number in (places or {0: None}).items()]
        added = self.spark.createDataFrame(numbers, f"_folder string, {_PLACE} bigint, _added bigint")
        return rows.join(F.broadcast(added), ["_folder", _PLACE]).select(*self.schema.names, F.coalesce("_kept", "_added").alias(VERSION))

    def _commit(self, places: dict[str, int], folder: str, after: int | None = None) -> dict[str, int] | None:
        """Adds the changes stored in ``folder`` at these ``places`` as the next versions; returns the versions of all changes.

        What was worked out from version ``after`` is only added to that one; None if there is a newer one.
        """
        while True:
            log = self.log()
            new = [(name, place) for name, place in places.items() if name not in log.changes]
            if not new:
                return log.changes
            if after is not None and log.version != after:
                return None
            if create_once(self.spark, f"{self.root}/log/{_entry(log.version + 1)}", json.dumps({"folder": folder, "changes": new})):
                return log.changes | {name: number for number, (name, _) in enumerate(new, log.version + 1)}

    def append(self, name: str, rows: DataFrame, after: int | None = None) -> int | None:
        """Adds ``rows`` as one change, unless there is one of this name; returns its version.

        A change that was worked out from version ``after`` is only added to that one; None if there is a newer one.
        """
        known = self.log().changes
        if name in known:
            return known[name]
        folder = f"changes/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).hint("rebalance").write.parquet(f"{self.root}/{folder}")
        versions = self._commit({name: 0}, folder, after)
        return versions and versions[name]

    def append_each(self, rows: DataFrame, by: str, order: Iterable) -> dict[str, int]:
        """Adds the rows of each value of ``by`` as a change named after it, in the given order; returns the versions of all changes.

        One job writes them all, and one entry of the log adds them.
        """
        known = self.log().changes
        new = [value for value in order if str(value) not in known]
        if not new:
            return known
        folder = f"changes/{uuid.uuid4().hex}"
        kind = T.StructField("_value", rows.schema[by].dataType)
        places = self.spark.createDataFrame([(value, place) for place, value in enumerate(new)], T.StructType([kind, T.StructField(_PLACE, T.LongType())]))
        placed = rows.join(F.broadcast(places), F.col(by).eqNullSafe(F.col("_value"))).select(*self.schema.names, _PLACE)
        placed.hint("rebalance", _PLACE).write.parquet(f"{self.root}/{folder}")
        return self._commit({str(value): place for place, value in enumerate(new)}, folder)

    def merge(self, counting: Callable[[DataFrame], DataFrame]) -> None:
        """Stores the rows that still count, as ``counting`` picks them from all, so that readers need no older change."""
        log = self.log()
        if None in log.folders.values() and len(log.folders) == 1 or not log.folders:
            return
        folder = f"merged/{uuid.uuid4().hex}"
        rows = counting(self.rows(log.version)).withColumnRenamed(VERSION, "_kept")
        rows.hint("rebalance").write.parquet(f"{self.root}/{folder}")
        create_once(self.spark, f"{self.root}/log/{_entry(log.version, _MERGED)}", json.dumps({"changes": log.changes, "folder": folder}))
