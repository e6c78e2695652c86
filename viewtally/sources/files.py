"""File and directory operations on cluster storage, using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A path that may not exist yet. Instances returned by `child` reuse the parent's FileSystem client."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        if parent:
            self._system = parent._system
        else:
            self._system = self._path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            )
        # Inherit ownership: everything under a directory created by this run also belongs to this run.
        self._created = parent is not None and parent._created

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}", self)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def resolved(self) -> str:
        """Return the fully qualified URI, for clients without the Hadoop configuration. The path must exist."""
        return self._system.resolvePath(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def create(self) -> None:
        if not self.exists():
            self._created = self._system.mkdirs(self._path)

    def write_file(self, content: bytes) -> None:
        """Write `content` to a new file at this path. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_file(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"cannot move {self.path} to {target.path}; is another job writing there?"
            )
        target._created, self._created = self._created, False

    def remove_if_created(self) -> None:
        """Delete the directory only if this instance created it or acquired ownership from one that did."""
        if self._created:
            self._system.delete(self._path, True)
            self._created = False
