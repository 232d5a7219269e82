"""File utilities and scratch directories for any file system that Spark is configured to use."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Matches the text after the path in Hadoop's FileStatus.toString() and captures the file length.
_FILE_LENGTH_PATTERN = re.compile(r"; isDirectory=false; length=([0-9]+)")


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which all executors can access.

    The setting is optional only in local mode, where it defaults to a temporary folder
    that is removed when the process exits.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or _local_checkpoint_dir(context.master)
        )
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path on shared storage, for results without an explicit output path."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _local_checkpoint_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor of the cluster can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gleanery-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(str(path))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def depth(self) -> int:
        """The number of components in the folder's absolute path."""
        return self._files.makeQualified(self._path).depth()

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString().rstrip("/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def listing(
        self, chunk_size: int, exclude_glob: str, with_empty: bool = False
    ) -> Iterator[list[tuple[str, int]]]:
        """Yield (name, length) pairs for the files directly inside the folder, in chunks of at most `chunk_size`.

        Entries whose names match `exclude_glob` are filtered out in the JVM. `with_empty` keeps them if they are empty.
        """
        hadoop = self._jvm.org.apache.hadoop
        util = self._jvm.java.util
        statuses = self._files.listStatus(self._path)
        # Py4J does not accept a FileStatus[] where an Object[] is expected.
        object_array = self._gateway.new_array(
            self._jvm.java.lang.Object, len(statuses)
        )
        self._jvm.System.arraycopy(statuses, 0, object_array, 0, len(statuses))
        status_list = util.ArrayList(util.Arrays.asList(object_array))
        status_list.removeIf(self._matches(exclude_glob, with_content=with_empty))
        statuses = status_list.toArray()
        for start in range(0, len(statuses), chunk_size):
            # Fetch two strings from the JVM per chunk to avoid four Py4J calls per file.
            chunk = self._gateway.new_array(
                hadoop.fs.FileStatus, min(chunk_size, len(statuses) - start)
            )
            self._jvm.System.arraycopy(statuses, start, chunk, 0, len(chunk))
            paths_and_statuses = (
                self._joined(values).split("\0")
                for values in (hadoop.fs.FileUtil.stat2Paths(chunk), chunk)
            )
            length_matches = (
                (path, _FILE_LENGTH_PATTERN.match(status.partition(path)[2]))
                for path, status in zip(*paths_and_statuses)
            )
            yield [
                (path.rpartition("/")[2], int(length_match[1]))
                for path, length_match in length_matches
                if length_match
            ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def move(self, name: str, new_name: str) -> None:
        """Move an entry to another path under this folder. The target must not already exist."""
        source, target = (
            self._path_type(self._path, relative_path)
            for relative_path in (name, new_name)
        )
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path_type(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _matches(self, glob: str, with_content: bool):
        """Build a Java predicate that matches a FileStatus by name and, if `with_content` is set, non-zero length.

        Hadoop's own filters only receive the path, so they cannot check the length.
        """
        lang = self._jvm.java.lang
        fs = self._jvm.org.apache.hadoop.fs
        status_class = fs.FileStatus._java_lang_class
        path_class = fs.Path._java_lang_class
        handles = lang.invoke.MethodHandles
        method_type = lang.invoke.MethodType.methodType
        lookup = handles.publicLookup()
        accept = lookup.bind(
            fs.GlobFilter(glob), "accept", method_type(lang.Boolean.TYPE, path_class)
        )
        predicate = handles.filterReturnValue(
            lookup.findVirtual(status_class, "getPath", method_type(path_class)), accept
        )
        if with_content:
            get_length = lookup.findVirtual(
                status_class, "getLen", method_type(lang.Long.TYPE)
            )
            long_to_int = method_type(lang.Integer.TYPE, lang.Long.TYPE)
            signum = lookup.findStatic(
                lang.Long._java_lang_class, "signum", long_to_int
            )
            length_sign = handles.filterReturnValue(get_length, signum)
            has_content = handles.explicitCastArguments(
                length_sign, method_type(lang.Boolean.TYPE, status_class)
            )
            predicate = handles.guardWithTest(predicate, has_content, predicate)
        predicate_class = self._jvm.java.util.function.Predicate._java_lang_class
        return lang.invoke.MethodHandleProxies.asInterfaceInstance(
            predicate_class, predicate
        )

    def _joined(self, values) -> str:
        return self._jvm.scala.Predef.genericWrapArray(values).mkString("\0")


def escape_glob(path: str) -> str:
    """Escape the characters in a path that Spark's readers would interpret as a glob pattern."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in str(path))
