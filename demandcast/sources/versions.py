"""Versioned outputs with atomic, manifest-based commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so an interrupted job
loses both. Here each write goes to a new folder and becomes visible only once a small manifest
references it::

    <path>/v00000001-<id>/part-...
    <path>/_versions/00000001.json

Readers use the latest manifest. Nothing is ever deleted, and each output supports one writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

_MANIFEST_DIR = "_versions"


@dataclass(frozen=True)
class Version:
    """The data folders and commit metadata (``notes``) of an output. Version 0 means never written."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def next_folder(self) -> str:
        """Generate a folder name for the next version that is unique across all writes, including failed ones."""
        return f"v{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"


class VersionedFolder:
    """Manages the versions of one output on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def locate(self, name: str) -> str:
        """Return the full path of a folder or file inside this output."""
        return posixpath.join(self.path, name)

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and host, so it resolves the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def children(self, folder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        path = self._hadoop_path(self.locate(folder))
        if not self._files.isDirectory(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def file_stamp(self) -> str | None:
        """Return the size and modification time of the file at this path, or ``None`` if it is not a file."""
        path = self._hadoop_path(self.path)
        if not self._files.isFile(path):
            return None
        status = self._files.getFileStatus(path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def current(self) -> Version:
        """Return the latest committed version."""
        # A long-running stream writes many manifests. Hadoop sorts glob matches, so only the last is inspected.
        manifests = self._files.globStatus(self._manifest("*.json"))
        if not manifests:
            return Version()
        stream = self._files.open(manifests[-1].getPath())
        try:
            return Version(**json.loads(stream.readAllBytes()))
        finally:
            stream.close()

    def commit(self, previous: Version, folders: Iterable[str], notes: dict) -> None:
        """Commit ``folders`` as the version after ``previous``; raise if another writer already committed it."""
        version = Version(previous.number + 1, list(folders), notes)
        temp_path = self._manifest(f"{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(asdict(version), indent=2).encode())
        finally:
            stream.close()
        manifest_path = self._manifest(f"{version.number:08d}.json")
        if self._files.exists(manifest_path) or not self._files.rename(
            temp_path, manifest_path
        ):
            raise RuntimeError(
                f"another job wrote version {version.number} of {self.path}"
            )

    def _manifest(self, name: str):
        return self._hadoop_path(self.locate(f"{_MANIFEST_DIR}/{name}"))


def current_paths(spark: SparkSession, path: str) -> list[str]:
    """Return the paths to read: the current folders if ``path`` is versioned, otherwise ``path`` itself."""
    output = VersionedFolder(spark, path)
    version = output.current()
    return (
        [output.locate(folder) for folder in version.folders]
        if version.number
        else [path]
    )
