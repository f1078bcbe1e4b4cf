"""Delivered tar archives, stored as one row per member line.

Each archive is a separate delivery; the business listings are the JSON-lines member whose
file name (after the last '/') is ``open_dataset_business.json``, under any directory
prefix.  Everything here is keyed by (archive_id, ...) so archives are processed in
parallel and a large archive is split by lines, not handled by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSINESS_MEMBER = "open_dataset_business.json"

TEXT_FIELDS = ["business_id", "name", "address", "city", "state", "postal_code", "categories"]
REAL_FIELDS = ["latitude", "longitude", "stars"]
INTEGER_FIELDS = ["review_count", "is_open"]
PARSED_COLUMNS = ["archive_id", "line_no", "business_id", "name", "address", "city", "state", "postal_code",
                  "latitude", "longitude", "stars", "review_count", "is_open", "categories"]


def basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def chosen_members(lines: DataFrame, member: str = BUSINESS_MEMBER) -> DataFrame:
    """Per archive, the lowest member_index whose file name equals ``member`` exactly."""
    return (lines.where(basename(F.col("member_name")) == F.lit(member))
            .groupBy("archive_id").agg(F.min(F.struct("member_index", "member_name")).alias("m"))
            .select("archive_id", F.col("m.member_index").alias("member_index"),
                    F.col("m.member_name").alias("chosen_member")))


def extract_member(lines: DataFrame, member: str = BUSINESS_MEMBER) -> DataFrame:
    """Lines of each archive's chosen member, one row per (archive_id, line_no)."""
    chosen = chosen_members(lines, member).select("archive_id", "member_index")
    named = lines.where(basename(F.col("member_name")) == F.lit(member))
    picked = named.join(chosen, ["archive_id", "member_index"], "left_semi")
    return (picked.dropDuplicates(["archive_id", "line_no"])
            .select("archive_id", "archive_path", "member_name", "line_no", "line"))


def archives_without(lines: DataFrame, member: str = BUSINESS_MEMBER) -> DataFrame:
    """The archives that lack the member."""
    found = F.max(basename(F.col("member_name")) == F.lit(member))
    return (lines.groupBy("archive_id").agg(F.min("archive_path").alias("archive_path"), found.alias("found"))
            .where(~F.col("found")).select("archive_id", "archive_path", F.lit(member).alias("member")))


def member_inventory(lines: DataFrame, member: str = BUSINESS_MEMBER) -> DataFrame:
    per_archive = lines.groupBy("archive_id").agg(
        F.min("archive_path").alias("archive_path"), F.count_distinct("member_index").alias("members"),
        F.count(F.lit(1)).alias("lines"))
    chosen = chosen_members(lines, member)
    named = lines.where(basename(F.col("member_name")) == F.lit(member))
    chosen_lines = (named.join(chosen.select("archive_id", "member_index"), ["archive_id", "member_index"], "left_semi")
                    .groupBy("archive_id").agg(F.count_distinct("line_no").alias("chosen_lines")))
    j = per_archive.join(chosen, "archive_id", "left").join(chosen_lines, "archive_id", "left")
    return j.select("archive_id", "archive_path", "members", "lines", "chosen_member",
                    F.coalesce(F.col("chosen_lines"), F.lit(0).cast("bigint")).alias("chosen_lines"),
                    F.col("chosen_member").isNotNull().alias("has_member"))


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, f"$.{key}", "variant")


def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(_field(v, key))


def parse_lines(extracted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each line as JSON with exact JSON typing; ``keep`` names more columns to carry along.

    Adds ``parsed`` (true for a complete JSON object) and ``bad_fields`` (keys present with
    a value of the wrong JSON type) next to the typed fields.  A wrong-typed or missing key
    is null for that field only."""
    # Inside brackets, text after the object makes the line invalid or a list of several.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    staged = (extracted.select(*keep, "archive_id", "line_no", "line", listed.alias("l"))
              .select(*keep, "archive_id", "line_no", "line", F.variant_get("l", "$[0]", "variant").alias("v"),
                      F.variant_get("l", "$[1]", "variant").isNull().alias("alone")))
    is_object = F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT") & F.col("alone"), F.lit(False))
    cols, bad = [], []
    vc = F.col("v")
    for key in TEXT_FIELDS + REAL_FIELDS + INTEGER_FIELDS:
        t = _json_type(vc, key)
        if key in TEXT_FIELDS:
            good, target = t == "STRING", "string"
        elif key in REAL_FIELDS:
            good, target = t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"), "double"
        else:
            good, target = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\([0-9]+,0\)$"), "bigint"
        cols.append(F.when(good, F.try_variant_get(vc, f"$.{key}", target)).alias(key))
        bad.append(F.when(t.isNotNull() & (t != "VOID") & ~good, F.lit(key)))
    return staged.select(*keep, "archive_id", "line_no", "line", is_object.alias("parsed"), *cols,
                         F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_fields"))


def parse_business_lines(extracted: DataFrame) -> DataFrame:
    return parse_lines(extracted).where("parsed").select(*PARSED_COLUMNS)


# Reference SQL (DuckDB dialect) over ``archive_lines``.
BUSINESS_MEMBER_LINES_SQL = """
WITH chosen AS (
  SELECT archive_id, min(member_index) AS member_index
  FROM archive_lines
  WHERE regexp_extract(member_name, '[^/]*$') = 'open_dataset_business.json'
  GROUP BY archive_id
)
SELECT a.archive_id, min(a.archive_path) AS archive_path, min(a.member_name) AS member_name, a.line_no,
       min(a.line) AS line
FROM archive_lines a JOIN chosen c ON a.archive_id = c.archive_id AND a.member_index = c.member_index
GROUP BY a.archive_id, a.line_no
"""
