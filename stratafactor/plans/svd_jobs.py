"""Decomposition jobs: each takes ``(spark, folder)`` and returns a DataFrame.

The coordinate-cell jobs read ``matrix_cells`` (1-based ``row_no, col_no, value``); the
keyed jobs build the matrix from string-keyed ratings through the ID dictionaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.operators import dictionary as dic
from stratafactor.operators import export
from stratafactor.operators.profiling import keyed_rating_matrix
from stratafactor.plans import svd as sv
from stratafactor.plans import training as tr
from stratafactor.plans.training_jobs import usable_ratings
from stratafactor.session import new_work_folder, read_table, write_and_read
from stratafactor.sources import cells as cells_src
from stratafactor.sources import lines as lines_src
from stratafactor.sources import ratings as ratings_src

RANK = 20


def cell_matrix(spark: SparkSession, folder: str, work: str):
    """Summed entries of ``matrix_cells`` (written to ``work``) and the matrix dimensions.

    Dimensions are the largest 1-based indices among accepted entries.
    """
    accepted = cells_src.accepted_cells(read_table(spark, folder, "matrix_cells"))
    entries = write_and_read(cells_src.sparse_entries(accepted), f"{work}/entries")
    return entries, sv.matrix_dims(entries)


def cell_svd(spark: SparkSession, folder: str, k: int = RANK):
    work = new_work_folder(spark, "svd")
    entries, dims = cell_matrix(spark, folder, work)
    return entries, sv.truncated_svd(entries, k, dims, folder=work), work


def svd_singular_values(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest singular values of the coordinate matrix."""
    _, s, _ = cell_svd(spark, folder)
    return sv.singular_values(s, spark)


def svd_row_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Left singular vectors (rank 20), one value per row and component."""
    _, s, _ = cell_svd(spark, folder)
    return sv.row_vectors(s)


def svd_column_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Right singular vectors (rank 20), one value per column and component."""
    _, s, _ = cell_svd(spark, folder)
    return sv.column_vectors(s)


def svd_reconstruct_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-20 reconstruction beside the value at each observed cell."""
    entries, s, _ = cell_svd(spark, folder)
    return sv.reconstruct_cells(cells_src.observed_entries(entries), s).select(
        "row_idx", "col_idx", "value", "approx"
    )


def svd_error_job(spark: SparkSession, folder: str) -> DataFrame:
    """The decomposition job: rank-20 SVD of the coordinate matrix and its observed-cell error.

    Entries with a null value or an index below 1 are rejected (see ``matrix_cell_rejects``).
    """
    entries, s, _ = cell_svd(spark, folder)
    err = sv.svd_error(cells_src.observed_entries(entries), s)
    print(f"rank-{s.k} SVD squared error on observed cells: {err:.6f}")
    return spark.createDataFrame([(s.k, err)], "k int, squared_error double")


def svd_error_of_files(spark: SparkSession, path: str, folder: str, k: int = RANK) -> DataFrame:
    """The decomposition job on headerless ``row,col,value`` text files read from ``path``.

    Rejected lines go to ``{folder}/quarantine`` with file name, line number and reason.  One row:
    ``k``, accepted and rejected lines, and the rank-k error on observed cells.
    """
    lines = write_and_read(lines_src.read_line_files(spark, path), f"{folder}/lines")
    rejects = write_and_read(cells_src.cell_line_rejects(lines), f"{folder}/quarantine")
    accepted = cells_src.accepted_cells(cells_src.parse_cell_lines(lines))
    entries = write_and_read(cells_src.sparse_entries(accepted), f"{folder}/entries")
    s = sv.truncated_svd(entries, k, sv.matrix_dims(entries), folder=folder)
    err = sv.svd_error(cells_src.observed_entries(entries), s)
    bad = rejects.count()
    return spark.createDataFrame(
        [(k, lines.count() - bad, bad, err)], "k int, n_accepted bigint, n_rejected bigint, squared_error double"
    )


def svd_error_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Observed-cell error of the truncated SVD for every rank 1..20."""
    work = new_work_folder(spark, "svd")
    entries, (n_rows, n_cols) = cell_matrix(spark, folder, work)
    k = min(RANK, min(n_rows, n_cols) - 1)
    s = sv.truncated_svd(entries, k, (n_rows, n_cols), folder=work)
    return sv.svd_error_by_rank(cells_src.observed_entries(entries), s)


def svd_dense_reconstruction(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the rank-20 approximation, written as comma-separated text folders."""
    _, s, work = cell_svd(spark, folder)
    out = f"{work}/dense_text"
    export.write_csv_folder(sv.dense_reconstruction(s), out)
    return export.read_csv_folder(spark, out, "row_idx bigint, col_idx bigint, approx double")


def approximate_singular_values(spark: SparkSession, folder: str) -> DataFrame:
    """Randomized estimates of the 20 largest singular values of the coordinate matrix."""
    work = new_work_folder(spark, "approx-svd")
    entries, dims = cell_matrix(spark, folder, work)
    vals = sv.approximate_singular_values(entries, RANK, dims)
    return spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(vals)], "component int, value double"
    )


def keyed_svd(valid: DataFrame, work: str, k: int = RANK):
    """Rank-k SVD of the user x item matrix of valid ratings (string keys)."""
    d = dic.id_dictionary(valid, f"{work}/ids")
    m = keyed_rating_matrix(valid, d).select("row_idx", "col_idx", "value")
    entries = write_and_read(m, f"{work}/entries")
    s = sv.truncated_svd(entries, k, (d.n_users, d.n_items), folder=work)
    return entries, s, d


def keyed_matrix_svd_error(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-20 SVD error of the string-keyed ratings matrix on its non-zero cells."""
    work = new_work_folder(spark, "keyed-svd")
    valid = ratings_src.valid_ratings(read_table(spark, folder, "ratings"))
    entries, s, d = keyed_svd(valid, work)
    err = sv.svd_error(cells_src.observed_entries(entries), s)
    return spark.createDataFrame(
        [(d.n_users, d.n_items, s.k, err)], "n_users bigint, n_items bigint, k int, squared_error double"
    )


def ratings_svd_summary(
    spark: SparkSession, ratings: DataFrame, work: str, dedupe: bool = True
) -> DataFrame:
    """k, largest and k-th singular value and observed-cell error of a ratings table's SVD.

    With ``dedupe=False`` rows sharing a seq are all summed into their cell.
    """
    valid = usable_ratings(ratings, dedupe)
    entries, s, _ = keyed_svd(valid, work)
    err = sv.svd_error(cells_src.observed_entries(entries), s)
    return spark.createDataFrame(
        [(s.k, s.sigma[0], s.sigma[-1], err)],
        "k int, sigma_1 double, sigma_k double, squared_error double",
    )


def factorization_vs_svd_error(spark: SparkSession, folder: str) -> DataFrame:
    """Observed-cell error of the rank-20 SVD and of default SGD training (rank 5)."""
    work = new_work_folder(spark, "compare")
    valid = ratings_src.valid_ratings(read_table(spark, folder, "ratings"))
    entries, s, d = keyed_svd(valid, f"{work}/svd")
    svd_err = sv.svd_error(cells_src.observed_entries(entries), s)
    enc = dic.encode_ratings(valid, d)
    run, _ = tr.until_finite(
        lambda own, path: tr.factorize(enc, d, own, path), tr.DEFAULT_SETTINGS, f"{work}/run", spark
    )
    sgd_err = tr.final_error(enc, d, run.factors)
    return spark.createDataFrame(
        [("svd", s.k, svd_err), ("sgd", tr.DEFAULT_SETTINGS.rank, sgd_err)],
        "method string, rank int, squared_error double",
    )
