"""Directory listing and small text file I/O for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_statuses(spark: SparkSession, directory: str) -> list:
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so the catalog does not resolve it against the warehouse directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, directory)
    )


def data_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total bytes of a directory's data files, excluding markers and checksums."""
    return sum(
        status.getLen()
        for status in _list_statuses(spark, directory)
        if status.isFile() and not status.getPath().getName().startswith(("_", "."))
    )


def find_input(spark: SparkSession, directory: str, name: str) -> str:
    """Return the path of a named job input, either a directory or a single CSV file."""
    for path in (
        f"{directory}/{name}",
        f"{directory}/{name}.csv",
        f"{directory}/{name}.csv.gz",
    ):
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"input '{name}' is missing from {directory}")


def read_text(
    spark: SparkSession, path: str, encoding: str = "UTF-8", limit: int = 2**30
) -> str:
    """Read up to ``limit`` decompressed bytes of a text file without running a Spark job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    stream = fs.open(hadoop_path)
    try:
        if codec := codec_factory.getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        return bytes(stream.readNBytes(limit)).decode(encoding, errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file without running a Spark job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
