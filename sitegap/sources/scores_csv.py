"""The scores CSV: one UTF-8 file with a header, best score first, read back without inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from sitegap.functions.columns import desc_nulls_last_order
from sitegap.sources.schemas import SCORE_COLUMNS, SCORES

EXPORT_COLUMNS = ["h3_index"] + SCORE_COLUMNS[1:]
# Unquoted empty field = null; a quoted "" = empty string.  The reader needs a null marker
# that is not the empty string to keep the two apart.
_READ_NULL_MARKER = "\u0001"


def _writer(df: DataFrame):
    return (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def export_scores_csv(scores: DataFrame, path: str, ranked_first: bool = True) -> None:
    """Write the scores as exactly one CSV part file under ``path``, replacing older output.

    One file means one writing task; it sorts its own rows, spilling as needed, since Spark
    does not promise the order in which merged partitions arrive."""
    out = scores.select(F.col("cell_id").alias("h3_index"), *SCORE_COLUMNS[1:])
    out = out.repartition(1)
    if ranked_first:
        out = out.sortWithinPartitions(*desc_nulls_last_order("void_score", "h3_index", "cuisine_type"))
    _writer(out).csv(path)


def export_ranked_csv(rows: DataFrame, path: str) -> None:
    """Write already ranked rows (with a rank column) in rank order as one CSV file."""
    _writer(rows.repartition(1).sortWithinPartitions("rank")).csv(path)


def _reader(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    try:
        return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
                .option("multiLine", True).option("encoding", "UTF-8").option("nullValue", _READ_NULL_MARKER)
                .option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    except AnalysisException as e:
        raise FileNotFoundError(f"scores file not found: {path}") from e


def read_scores_text(spark: SparkSession, path: str) -> DataFrame:
    """The exported rows as strings, exactly as written."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    return _reader(spark, schema, path)


def scan_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Exported scores read back with the score types; postal codes stay text."""
    schema = T.StructType([T.StructField("h3_index", T.StringType())] + SCORES.fields[1:])
    df = _reader(spark, schema, path)
    df.schema  # resolves the path now, so a missing file fails here
    return df.withColumnRenamed("h3_index", "cell_id")
