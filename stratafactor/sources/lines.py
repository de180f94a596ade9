"""Raw ``user,item,rating`` text lines: parsing, rejects and per-file delivery summaries.

A line is split at every comma; quotes have no meaning and IDs are kept exactly as written
(quotes, spaces, case).  A line is accepted when it has at least three fields and the third,
with surrounding white space (a trailing carriage return included) removed, is a finite
decimal number.  Fields after the third, such as a date, are ignored.  Rejected lines get a
reason: 'blank' (empty line), 'too_few_fields' (one or two fields) or 'bad_rating'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafactor.operators.dictionary import dense_index

# A finite decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _classified(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",", -1)
    third = F.regexp_replace(F.get(fields, 2), r"^\s+|\s+$", "")
    is_number = third.rlike(DECIMAL_PATTERN)
    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(~F.coalesce(is_number, F.lit(False)), F.lit("bad_rating"))
    )
    return lines.select(
        "line_id",
        "file_name",
        "line_no",
        F.get(fields, 0).alias("user_id"),
        F.get(fields, 1).alias("item_id"),
        third.alias("_rating_text"),
        F.size(fields).alias("n_fields"),
        reason.alias("reason"),
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed ratings ``(seq, user_id, item_id, rating)``, seq = line_id."""
    c = _classified(lines)
    return c.where(F.col("reason").isNull()).select(
        F.col("line_id").alias("seq"),
        "user_id",
        "item_id",
        F.col("_rating_text").cast("double").alias("rating"),
    )


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines ``(line_id, file_name, line_no, reason)`` for the quarantine table."""
    c = _classified(lines)
    return c.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")


def rating_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines read, accepted, rejected by reason, and accepted lines with extra fields."""
    c = _classified(lines)
    r = F.col("reason")
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(r.isNull(), 1)).alias("n_accepted"),
        F.count(F.when(r == "blank", 1)).alias("n_blank"),
        F.count(F.when(r == "too_few_fields", 1)).alias("n_too_few_fields"),
        F.count(F.when(r == "bad_rating", 1)).alias("n_bad_rating"),
        F.count(F.when(r.isNull() & (F.col("n_fields") > 3), 1)).alias("n_extra_fields"),
    )


def read_line_files(spark, path: str) -> DataFrame:
    """Read raw text files into ``(line_id, file_name, line_no, line)``.

    ``line_id`` numbers all lines in file-name order and line order within each file, and
    ``line_no`` is the 1-based line number inside its file.  Large files split across tasks
    keep their order: lines are ordered by file, split offset and position in the split.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered, _ = dense_index(raw, ["file_name", "_block", "_pos"], idx_col="line_id")
    first = numbered.groupBy("file_name").agg(F.min("line_id").alias("_first"))
    return (
        numbered.join(first, "file_name")
        .select(
            "line_id",
            "file_name",
            (F.col("line_id") - F.col("_first") + 1).alias("line_no"),
            "line",
        )
    )


_CLASSIFIED_SQL = r"""
WITH c AS (
  SELECT line_id, file_name, line_no, string_split(line, ',') AS f,
         regexp_replace(coalesce(string_split(line, ',')[3], ''), '^\s+|\s+$', '', 'g') AS third,
         line
  FROM rating_lines
), r AS (
  SELECT *, CASE WHEN line = '' THEN 'blank'
                 WHEN len(f) < 3 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(third, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN 'bad_rating' END AS reason
  FROM c
)
"""

INGEST_RATING_LINES_SQL = (
    _CLASSIFIED_SQL
    + "SELECT line_id AS seq, f[1] AS user_id, f[2] AS item_id, CAST(third AS DOUBLE) AS rating "
    "FROM r WHERE reason IS NULL"
)

RATING_LINE_REJECTS_SQL = (
    _CLASSIFIED_SQL
    + "SELECT line_id, file_name, line_no, reason FROM r WHERE reason IS NOT NULL"
)

RATING_FILE_SUMMARY_SQL = (
    _CLASSIFIED_SQL
    + """SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_rating') AS n_bad_rating,
       count(*) FILTER (WHERE reason IS NULL AND len(f) > 3) AS n_extra_fields
FROM r GROUP BY file_name"""
)
