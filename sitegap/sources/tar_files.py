"""Lines of one member of many tar archives, read in place.

``spark.read.format("tar_lines")`` finds the member by the headers alone, skipping over all other
data, and reads its bytes where they are: nothing is unpacked.  A large member is split into byte
ranges like any text file, so one huge archive keeps many tasks busy.
"""

from __future__ import annotations

import sys
import tarfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sitegap.plans.reports import report
from sitegap.sources.archives import BUSINESS_MEMBER

# Readers travel to the executors by value: no copy has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES, CHUNK_BYTES = 128 << 20, 4 << 20
LISTING_THREADS = 32


def _open(path: str) -> pa.NativeFile:
    files, inner = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
    return files.open_input_file(inner)


def archive_paths(folder: str) -> list[str]:
    """The .tar files in a folder of any file system that Arrow reads, or the path of one file."""
    has_scheme = "://" in folder or folder.startswith("file:")
    files, inner = fs.FileSystem.from_uri(folder) if has_scheme else (fs.LocalFileSystem(), folder)
    found = files.get_file_info(inner)
    if found.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"archive is missing: {folder}")
    listed = [found] if found.is_file else files.get_file_info(fs.FileSelector(inner))
    scheme = folder.split("://")[0] + "://" if "://" in folder and not folder.startswith("file:") else ""
    return sorted(scheme + f.path for f in listed if f.is_file and (found.is_file or f.path.endswith(".tar")))


def archive_members(path: str) -> list[tuple[str, int, int]]:
    """Name, first byte and size of each file in an archive; raises ``ValueError`` for a damaged one."""
    try:
        with _open(path) as source, tarfile.open(fileobj=source, mode="r:") as archive:
            members, end = [], source.size()
            for member in archive:
                if member.offset_data + member.size > end:
                    raise ValueError(f"archive is damaged: {path}: {member.name} is cut off")
                if member.isfile():
                    members.append((member.name, member.offset_data, member.size))
            return members
    except tarfile.TarError as e:
        raise ValueError(f"archive is damaged: {path}: {e}") from e
    except FileNotFoundError as e:
        raise FileNotFoundError(f"archive is missing: {path}") from e


def chosen_member(members: list[tuple[str, int, int]], member: str) -> tuple[str, int, int] | None:
    """The first one whose name after the last '/' is exactly ``member``."""
    return next((m for m in members if m[0].rpartition("/")[2] == member), None)


def lines_in_range(source: pa.NativeFile, start: int, end: int, first: int, last: int) -> Iterator[list[bytes]]:
    """The lines that begin from ``first`` up to ``last``, in a text from byte ``start`` to ``end``.

    Only a line feed ends a line.  Lines come in lists of about CHUNK_BYTES."""
    at, rest = first, b""
    if first > start:  # the line that the range before has begun ends here
        source.seek(first - 1)
        while True:
            chunk = source.read(min(CHUNK_BYTES, end - source.tell()))
            found = chunk.find(b"\n")
            if found >= 0 or not chunk:
                at = source.tell() - len(chunk) + found + 1 if chunk else end
                break
    source.seek(at)
    while at < last:
        chunk = source.read(min(max(CHUNK_BYTES, len(rest)), end - source.tell()))
        *lines, rest = (rest + chunk).split(b"\n")
        if not chunk:
            lines, rest = ([rest] if rest else []), b""
        kept = []
        for line in lines:
            if at >= last:
                break
            kept.append(line)
            at += len(line) + 1
        yield kept
        if not chunk:
            break


class LineRange(InputPartition):
    """One byte range of an archive's member."""

    def __init__(self, path: str, name: str, start: int, end: int, split: int, first: int, last: int):
        super().__init__((path, split))
        self.path, self.name, self.start, self.end = path, name, start, end
        self.split, self.first, self.last = split, first, last


class TarLineReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.member = options["path"], options.get("member", BUSINESS_MEMBER)
        self.split_bytes = int(options.get("splitBytes", SPLIT_BYTES))

    def partitions(self) -> list[LineRange]:
        paths, ranges = archive_paths(self.folder), []
        with ThreadPoolExecutor(LISTING_THREADS) as pool:
            for path, members in zip(paths, pool.map(archive_members, paths)):
                name, start, size = chosen_member(members, self.member) or ("", 0, 0)
                ranges += [LineRange(path, name, start, start + size, i, first, min(first + self.split_bytes, start + size))
                           for i, first in enumerate(range(start, start + size, self.split_bytes))]
        return ranges or [LineRange("", "", 0, 0, 0, 0, 0)]

    def read(self, part: LineRange) -> Iterator[pa.RecordBatch]:
        if part.first == part.last:
            return
        nth = 0
        with _open(part.path) as source:
            for lines in lines_in_range(source, part.start, part.end, part.first, part.last):
                n = len(lines)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.path] * n, pa.string()), pa.array([part.name] * n, pa.string()),
                     pa.array([part.split] * n, pa.int32()), pa.array(range(nth + 1, nth + n + 1), pa.int64()),
                     pa.array([line.decode(errors="replace") for line in lines], pa.string())],
                    ["archive_path", "member_name", "split", "nth", "line"])
                nth += n


class TarLines(DataSource):
    """Options: ``path`` (a folder or one file), ``member`` (a file name) and ``splitBytes``."""

    @classmethod
    def name(cls) -> str:
        return "tar_lines"

    def schema(self) -> str:
        return "archive_path string, member_name string, split int, nth bigint, line string"

    def reader(self, schema) -> TarLineReader:
        return TarLineReader(self.options)


def report_archives_without(spark: SparkSession, folder: str, member: str = BUSINESS_MEMBER) -> int:
    """Report each archive that lacks the member, with the members it has; returns how many do."""
    paths = archive_paths(folder)
    lacking = 0
    with ThreadPoolExecutor(LISTING_THREADS) as pool:
        for path, members in zip(paths, pool.map(archive_members, paths)):
            if chosen_member(members, member) is None:
                lacking += 1
                report("archive %s has no member %s, only %s", path, member, ", ".join(m[0] for m in members) or "none", warn=True)
    return lacking


def read_tar_lines(spark: SparkSession, folder: str, out: str, member: str = BUSINESS_MEMBER,
                   split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """archive_path, member_name, line_no and line of the member in every archive of a folder.

    Lines are stored under ``out`` as the splits read them, numbered from the split's start; a
    line's number in the member follows from how many the earlier splits hold."""
    report_archives_without(spark, folder, member)
    spark.dataSource.register(TarLines)
    (spark.read.format("tar_lines").option("member", member).option("splitBytes", split_bytes).load(folder)
     .write.parquet(f"{out}/lines"))
    lines = spark.read.parquet(f"{out}/lines")
    earlier = Window.partitionBy("archive_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = (lines.groupBy("archive_path", "split").agg(F.count(F.lit(1)).alias("n"))
              .select("archive_path", "split", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (lines.join(before, ["archive_path", "split"])
            .select("archive_path", "member_name", (F.col("before") + F.col("nth")).alias("line_no"), "line"))
