"""Word splitting and stored intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegap.plans.workspace import run_dir

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: A-Z to lower case, other ASCII characters but a-z and 0-9 to spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32
                   for c in range(256))


def words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space; ``bytes.split`` cuts at exactly those six characters."""
    return text.encode().split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """As :func:`words`, with A-Z (and nothing else) in lower case."""
    return text.encode().translate(ASCII_LOWER).split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and all characters beyond ASCII."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def word_count(text: Column) -> Column:
    """The number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_of_ids(column: str, parts: int) -> Column:
    """crc32 of the id's decimal text, modulo ``parts``: a stable split of rows into folds; 0 for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(0))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Workspace:
    """Stored intermediate tables of one run, in the folder that all executors share.

    Reading a stored table instead of a cached one cuts the lineage and survives the loss of
    any executor.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, run_dir(spark, job)

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)
