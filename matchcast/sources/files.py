"""Small-file I/O and directory listing on Hadoop-compatible file systems (HDFS, S3, local)."""

import json
import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of an entry in the directory."""
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the path."""
        return self._fs.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in the directory."""
        return self._fs.exists(self._to_path(self.child(name)))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._glob(pattern))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None``."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_json(self, name: str) -> dict:
        """Read a small JSON file."""
        return json.loads(self.read_file(name))

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._to_path(self.child(name)))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Write a small JSON file with :meth:`create_file`."""
        self.create_file(name, json.dumps(content, indent=1).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically via rename, or raise ``FileExistsError`` if it exists."""
        target_path = self._to_path(self.child(name))
        temp_path = self._to_path(self.child(f"{name}.{uuid.uuid4().hex}.draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.child(name)} was written by another job")

    def create_for_this_run(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on exit."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._to_path(self.child(pattern))) or []


class ManifestLog:
    """A log of versioned JSON manifests that track a directory's committed contents.

    Data is written to a new subdirectory, then committed in the next manifest. Readers use the
    latest manifest, so they never see partial writes and nothing is ever overwritten.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._files = HadoopDirectory(spark, f"{base_dir}/_manifests")
        latest_name = self._files.last_name("*.json")
        self._newest = self._files.read_json(latest_name) if latest_name else None

    def newest(self) -> dict | None:
        """Return the latest manifest, including its ``version``, or ``None`` if there is none."""
        manifest = self._newest
        while self._files.has(_manifest_name(_next_version(manifest))):
            manifest = self._newest = self.numbered(_next_version(manifest))
        return manifest

    def numbered(self, version: int) -> dict:
        """Read the manifest for the given version."""
        return self._files.read_json(_manifest_name(version))

    def publish(self, content: dict, after: dict | None) -> None:
        """Commit the version following manifest ``after``; fail if another job did so first."""
        version = _next_version(after)
        self._files.create_json(
            _manifest_name(version), {**content, "version": version}
        )


def _next_version(manifest: dict | None) -> int:
    return manifest["version"] + 1 if manifest else 1


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def generate_unique_name(prefix: str) -> str:
    """Generate a readable directory name that is unique across past and concurrent writes."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
