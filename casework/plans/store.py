"""Versioned tables under one root folder, switched together.

Every table is written as a new version in its own folder. A run then makes all
its tables current at once with one marker, which names the folders of every
table. The marker is written under a temporary name and renamed, so a run that
stops at any point leaves the previous tables current and readable.

The fact is kept as a list of parts: each batch hides the rows that earlier
parts hold from its first date on. A refresh thus writes its batch alone, the
older history stays where it is, and a backup is the list of the parts before.
Versions are never changed or removed.

Paths go through Hadoop's FileSystem API, so the root may be any file system
the cluster can reach (HDFS, local disk in tests). The rename must be atomic there.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_NAME = re.compile(r"^[A-Za-z0-9_.=-]+$")


@dataclass(frozen=True)
class Part:
    """A folder of a table's rows; those of earlier parts are hidden from the ISO date ``first`` on."""

    path: str
    first: str | None = None
    extract: int | None = None


def merged(parts: list[Part], batch: Part) -> list[Part]:
    """The parts once ``batch`` replaces earlier rows from its first date on.

    The batch of an extract goes before those of later extracts, so extracts may come in any order.
    A batch without a first date is empty and changes nothing. Parts hidden whole are left out.
    """
    if parts and batch.first is None:
        return parts
    later = [i for i, p in enumerate(parts) if None not in (p.extract, batch.extract) and p.extract > batch.extract]
    at = later[0] if later else len(parts)
    out = [*parts[:at], batch, *parts[at:]]
    return [p for i, p in enumerate(out) if p.first is None or all(q.first is None or q.first > p.first for q in out[i + 1 :])]


class TableStore:
    """Named tables with atomic version switching."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._Path(self.root).getFileSystem(conf)

    @staticmethod
    def new_version(tag: str) -> str:
        """A fresh, sortable version name for one run."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:8]}-{tag}"

    def version_path(self, name: str, version: str) -> str:
        if not _VERSION_NAME.match(version):
            raise ValueError(f"bad version name {version!r}")
        return f"{self.root}/{name}/v={version}"

    # --- what is current ---------------------------------------------------
    def _marker(self, number: int) -> str:
        return f"{self.root}/_runs/{number:012d}"

    def _newest(self) -> tuple[int, dict]:
        """Number and content of the newest marker; 0 and nothing before the first."""
        folder = self._Path(f"{self.root}/_runs")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        if not number:
            return 0, {}
        stream = self._fs.open(self._Path(self._marker(number)))
        try:
            return number, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _entry(self, name: str) -> dict:
        return self._newest()[1].get(name, {})

    def current_version(self, name: str) -> str | None:
        return self._entry(name).get("version")

    def parts(self, name: str) -> list[Part]:
        """The parts of the current version, oldest first; none before the first version."""
        return [Part(**p) for p in self._entry(name).get("parts", [])]

    def applied_extracts(self, name: str) -> set[int]:
        """Ids of the extracts that table ``name`` includes."""
        return set(self._entry(name).get("extracts", []))

    def publish(self, version: str, tables: dict[str, list[Part]], extract: int | None = None) -> None:
        """Make the given parts current for all ``tables`` at once, and record the extract they now include."""
        number, current = self._newest()
        for name, parts in tables.items():
            applied = set(current.get(name, {}).get("extracts", []))
            current[name] = {
                "version": version,
                "parts": [asdict(p) for p in parts],
                "extracts": sorted(applied if extract is None else applied | {extract}),
            }
        draft, marker = self._Path(f"{self.root}/_runs/_{version}-{uuid.uuid4().hex[:8]}"), self._Path(self._marker(number + 1))
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(current).encode()))
        finally:
            out.close()
        if self._fs.exists(marker) or not self._fs.rename(draft, marker):
            raise IOError(f"another run switched its tables while {version} did")

    # --- reads and writes -----------------------------------------------
    def part(self, name: str, version: str, first: _dt.date | None = None, extract: int | None = None) -> Part:
        """A written, complete version as a part."""
        path = self.version_path(name, version)
        if not self._fs.exists(self._Path(f"{path}/_SUCCESS")):
            raise ValueError(f"version {version} of {name} is not complete")
        return Part(path, first.isoformat() if first else None, extract)

    def read_parts(self, parts: list[Part]) -> DataFrame | None:
        """The rows of all parts that no later part hides; the bounds reach the Parquet scans."""
        frames, bound = [], None
        for part in reversed(parts):
            rows = self.spark.read.parquet(part.path)
            frames.append(rows if bound is None else rows.where(F.col("created_date") < F.lit(_dt.date.fromisoformat(bound))))
            bound = min(filter(None, (bound, part.first)), default=None)
        return reduce(DataFrame.unionByName, reversed(frames)) if frames else None

    def read(self, name: str) -> DataFrame | None:
        return self.read_parts(self.parts(name))

    def write(
        self, name: str, df: DataFrame, version: str, sort_by: list[str] | None = None, publish: bool = True
    ) -> DataFrame:
        """Write ``df`` as a new version into its own, new folder (an existing folder is an error).

        With ``publish`` the version becomes the whole current table at once; otherwise call
        ``publish`` later, so several tables switch together after all are written.
        Returns a DataFrame over the written files, so later steps read the stored rows
        instead of recomputing them.
        """
        path = self.version_path(name, version)
        if self.current_version(name) == version:
            raise ValueError(f"version {version} of {name} is current; write a new version instead")
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("errorifexists").parquet(path)
        if publish:
            self.publish(version, {name: [self.part(name, version)]})
        return self.spark.read.parquet(path)
