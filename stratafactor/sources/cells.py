"""Numeric coordinate cells ``(row_no, col_no, value)`` of a sparse matrix, 1-based.

A decomposition job receives its matrix as coordinate entries.  Entries with a null or NaN
value, or an index below the base, cannot be used and are set aside with a reason.  The
matrix itself sums repeated entries of a cell, as a compressed sparse matrix would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafactor.sources.lines import DECIMAL_PATTERN


def _classified(lines: DataFrame) -> DataFrame:
    fields = F.split("line", ",", -1)
    row, col, value = (F.regexp_replace(F.get(fields, F.lit(k)), r"^\s+|\s+$", "") for k in range(3))

    def index(text):
        return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))

    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(~F.coalesce((index(row) >= 1) & (index(col) >= 1), F.lit(False)), F.lit("bad_index"))
        .when(~value.rlike(DECIMAL_PATTERN), F.lit("bad_value"))
    )
    return lines.select(
        "line_id", "file_name", "line_no", index(row).alias("row_no"), index(col).alias("col_no"),
        value.try_cast("double").alias("value"), reason.alias("reason"),
    )


def parse_cell_lines(lines: DataFrame) -> DataFrame:
    """Accepted ``row,col,value`` lines as typed cells ``(row_no, col_no, value)``.

    A line is split at every comma.  It is accepted when, white space around fields aside, the
    first two are whole numbers from 1 in plain digits and the third is a finite decimal number.
    """
    return _classified(lines).where("reason is null").select("row_no", "col_no", "value")


def cell_line_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines ``(line_id, file_name, line_no, reason)`` for the quarantine table.

    Reasons: 'blank', 'too_few_fields', 'bad_index' and 'bad_value', the first that applies.
    """
    return _classified(lines).where("reason is not null").select("line_id", "file_name", "line_no", "reason")


def _bad_index(index_base: int):
    return (
        F.col("row_no").isNull()
        | F.col("col_no").isNull()
        | (F.col("row_no") < index_base)
        | (F.col("col_no") < index_base)
    )


def cell_rejects(cells: DataFrame, index_base: int = 1) -> DataFrame:
    """Entries a decomposition cannot use: ``(row_no, col_no, value, reason)``.

    Reasons: 'bad_index' (checked first), 'null_value', 'nan_value'.  Identical rejected
    entries each give their own row.
    """
    reason = (
        F.when(_bad_index(index_base), F.lit("bad_index"))
        .when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.isnan("value"), F.lit("nan_value"))
    )
    return (
        cells.select("row_no", "col_no", "value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def accepted_cells(cells: DataFrame, index_base: int = 1, strict: bool = False) -> DataFrame:
    """Entries a decomposition can use, shifted to 0-based ``(row_idx, col_idx, value)``.

    Entries listed by :func:`cell_rejects` (null or NaN value, index below the base) are
    left out.  With ``strict`` such an entry other than a null value fails the job instead.
    """
    kept = cells.where(F.col("value").isNotNull())
    if strict:
        bad = _bad_index(index_base) | F.isnan("value")
        kept = kept.withColumn(
            "value",
            F.when(bad, F.raise_error(F.lit("coordinate cell with a bad index or NaN value")))
            .otherwise(F.col("value"))
            .cast("double"),
        )
    else:
        kept = kept.where(~_bad_index(index_base) & ~F.isnan("value"))
    return kept.select(
        (F.col("row_no") - index_base).cast("bigint").alias("row_idx"),
        (F.col("col_no") - index_base).cast("bigint").alias("col_idx"),
        F.col("value").cast("double").alias("value"),
    )


def sparse_entries(accepted: DataFrame) -> DataFrame:
    """Sum repeated entries of a cell: ``(row_idx, col_idx, value, entries)``; zero sums kept."""
    return accepted.groupBy("row_idx", "col_idx").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("entries")
    )


def observed_entries(entries: DataFrame) -> DataFrame:
    """Summed cells whose value is not zero: ``(row_idx, col_idx, value)``."""
    return entries.where(F.col("value") != 0).select("row_idx", "col_idx", "value")


def matrix_profile(accepted: DataFrame) -> DataFrame:
    """Shape and fill of the matrix in one row.

    n_rows and n_cols are the largest 1-based index on each axis; n_entries counts accepted
    entries, n_cells distinct cells, n_nonzero cells whose sum is not zero, and used_rows and
    used_cols the distinct indices.  Computed from the per-cell sums plus per-axis distincts.
    """
    cells = sparse_entries(accepted)
    cell_stats = cells.agg(
        F.sum("entries").alias("n_entries"),
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(F.col("value") != 0, 1)).alias("n_nonzero"),
        (F.max("row_idx") + 1).alias("n_rows"),
        (F.max("col_idx") + 1).alias("n_cols"),
        F.count_distinct("row_idx").alias("used_rows"),
        F.count_distinct("col_idx").alias("used_cols"),
    )
    return cell_stats.select(
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_cols").cast("bigint").alias("n_cols"),
        F.col("n_entries").cast("bigint").alias("n_entries"),
        "n_cells",
        "n_nonzero",
        "used_rows",
        "used_cols",
    )


ACCEPTED_CELLS_CTE = """
WITH acc AS (SELECT row_no - 1 AS row_idx, col_no - 1 AS col_idx, value
             FROM matrix_cells WHERE value IS NOT NULL)
"""

SPARSE_MATRIX_ENTRIES_SQL = (
    ACCEPTED_CELLS_CTE
    + "SELECT row_idx, col_idx, sum(value) AS value, count(*) AS entries FROM acc "
    "GROUP BY row_idx, col_idx"
)

OBSERVED_MATRIX_ENTRIES_SQL = (
    ACCEPTED_CELLS_CTE
    + "SELECT row_idx, col_idx, sum(value) AS value FROM acc GROUP BY row_idx, col_idx "
    "HAVING sum(value) <> 0"
)

MATRIX_CELL_REJECTS_SQL = """
SELECT row_no, col_no, value,
       CASE WHEN row_no < 1 OR col_no < 1 THEN 'bad_index'
            WHEN value IS NULL THEN 'null_value' ELSE 'nan_value' END AS reason
FROM matrix_cells
WHERE row_no < 1 OR col_no < 1 OR value IS NULL OR isnan(value)
"""

SPARSE_MATRIX_PROFILE_SQL = (
    ACCEPTED_CELLS_CTE
    + """, cells AS (SELECT row_idx, col_idx, sum(value) AS value, count(*) AS n
                  FROM acc GROUP BY row_idx, col_idx)
SELECT max(row_idx) + 1 AS n_rows, max(col_idx) + 1 AS n_cols, sum(n)::BIGINT AS n_entries,
       count(*) AS n_cells, count(*) FILTER (WHERE value <> 0) AS n_nonzero,
       count(DISTINCT row_idx) AS used_rows, count(DISTINCT col_idx) AS used_cols
FROM cells"""
)
