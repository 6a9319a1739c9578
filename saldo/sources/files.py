"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Name prefixes of the files that Spark writes to a dataset folder.
_SPARK_FILE_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")
_SMALL_FILE_BYTES = 16 << 20


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop
        self._as_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so that all Spark components resolve it consistently."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        try:
            statuses = fs.listStatus(hadoop_path)
        except Py4JJavaError as error:
            # The job that created the folder may have deleted it since the existence check.
            if is_instance_of(
                self._gateway, error.java_exception, "java.io.FileNotFoundException"
            ):
                return []
            raise
        # Fetch the paths as one string, since a Py4J call per entry would be much slower.
        paths = self._hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = self._as_sequence(paths).mkString("\0")
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def parts_in(self, folder: str) -> list[str]:
        """Return the paths of the Spark part files in a folder, in task order."""
        names = [name for name in self.names_in(folder) if name.startswith("part-")]
        return [f"{folder}/{name}" for name in sorted(names, key=len)]

    def surplus_files(self, folder: str) -> int:
        """Return a folder's recursive file count minus the count expected for its total size."""
        fs, hadoop_path = self._locate(folder)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getFileCount() - summary.getLength() // _SMALL_FILE_BYTES

    def check_replaceable(self, folder: str) -> None:
        """Raise if the folder is unsafe to overwrite because it holds anything but Spark output."""
        unexpected_names = [
            name
            for name in self.names_in(folder)
            if not name.startswith(_SPARK_FILE_PREFIXES)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{folder} cannot be replaced, as it holds {unexpected_names[0]}"
            )

    def touch(self, path: str) -> None:
        """Create an empty file."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path).close()

    def claim(self, path: str) -> bool:
        """Try to create an empty lock file. Return True if created, False if it already exists."""
        fs, hadoop_path = self._locate(path)
        try:
            return fs.createNewFile(hadoop_path)
        except Py4JJavaError:
            if fs.exists(hadoop_path):
                return False
            raise

    def concatenate(self, header: bytes, sources: Iterable[str], target: str) -> None:
        """Stream ``header`` and then the source files into ``target``.

        No checksum file is written, since editing the target later would invalidate it.
        """
        fs, hadoop_path = self._locate(target)
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            fs = fs.getRawFileSystem()
        with closing(fs.create(hadoop_path, True)) as output_stream:
            output_stream.write(header)
            for source_fs, source in map(self._locate, sources):
                with closing(source_fs.open(source)) as input_stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, self._settings, False
                    )

    def ensure_folder(self, path: str) -> None:
        """Create a folder if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot make the folder {path}")

    def new_folder(self, path: str) -> ManagedFolder:
        """Create a managed folder, raising if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.ensure_folder(path)
        return ManagedFolder(self, path)


class ManagedFolder:
    """A folder created by this process. Nothing else can be deleted through this module."""

    def __init__(self, fs: HadoopFileSystem, path: str) -> None:
        self._files = fs
        self.path = path

    def publish(self, name: str, folder: str) -> None:
        """Move a subfolder's part files into an existing ``folder``, one atomic rename per file."""
        for part_path in self._files.parts_in(f"{self.path}/{name}"):
            fs, source = self._files._locate(part_path)
            if not fs.rename(
                source, self._files._locate(f"{folder}/{source.getName()}")[1]
            ):
                raise OSError(f"cannot move {part_path} into {folder}")

    def remove_entry(self, name: str) -> None:
        """Delete one file or subfolder."""
        fs, hadoop_path = self._files._locate(f"{self.path}/{name}")
        fs.delete(hadoop_path, True)

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = self._files._locate(self.path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        fs, hadoop_path = self._files._locate(self.path)
        fs.deleteOnExit(hadoop_path)
