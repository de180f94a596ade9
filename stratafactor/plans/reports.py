"""Table-level jobs: each reads the tables it needs from a folder and returns its result.

Every function here takes ``(spark, folder)``, where ``folder`` holds the tables as
``{name}.parquet``; intermediate tables go to a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.operators import dictionary as dic
from stratafactor.operators import export, profiling, refresh, scoring, topk
from stratafactor.session import new_work_folder, read_table
from stratafactor.sources import cells as cells_src
from stratafactor.sources import lines as lines_src
from stratafactor.sources import ratings as ratings_src


def _valid(spark, folder, columns=ratings_src.RATING_COLUMNS) -> DataFrame:
    return ratings_src.valid_ratings(read_table(spark, folder, "ratings"), columns)


def _deliveries(spark, folder, columns=ratings_src.RATING_COLUMNS) -> DataFrame:
    return ratings_src.valid_deliveries(read_table(spark, folder, "ratings"), columns)


def _dictionary(spark, folder) -> dic.IdDictionary:
    return dic.id_dictionary(_deliveries(spark, folder), f"{new_work_folder(spark, 'dictionary')}/ids")


# ---- ratings: validity, dictionaries, matrices -------------------------------------------


def rating_id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Per side, distinct IDs of valid ratings numbered from 0 in first-seen order."""
    return _dictionary(spark, folder).table


def encoded_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings with dense indices, item first: seq, item_idx, user_idx, rating."""
    return dic.encode_ratings(_valid(spark, folder), _dictionary(spark, folder))


def rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings per user and per item, repeats of a pair counted every time."""
    return dic.rating_counts(_valid(spark, folder))


def rating_matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, items, valid ratings and distinct cells; empty input fails."""
    return profiling.rating_matrix_shape(_valid(spark, folder))


def keyed_rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse user x item matrix of the string-keyed ratings, repeated ratings summed."""
    return profiling.keyed_rating_matrix(_valid(spark, folder), _dictionary(spark, folder))


def rating_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a null or NaN rating, once per seq, with the reason."""
    return ratings_src.rating_quarantine(read_table(spark, folder, "ratings"))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once and how many copies arrived."""
    return ratings_src.repeated_deliveries(read_table(spark, folder, "ratings").select("seq"))


def repeated_pair_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs a user rated more than once."""
    return profiling.repeated_pair_ratings(_deliveries(spark, folder))


def unknown_item_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of items absent from the catalog, per item."""
    return profiling.unknown_item_ratings(_valid(spark, folder), read_table(spark, folder, "titles"))


def item_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog item: ratings, distinct raters, mean rating and title."""
    return profiling.item_rating_summary(_valid(spark, folder), read_table(spark, folder, "titles"))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: ratings, distinct items, first and last seq, rating sum."""
    return profiling.user_activity_summary(_valid(spark, folder))


def rating_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of delivered rating values, records once per seq."""
    once = ratings_src.once_per_seq(read_table(spark, folder, "ratings"), ["rating"])
    return profiling.rating_value_profile(once)


def item_popularity_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Share of valid ratings held by each decile of items."""
    return profiling.item_popularity_deciles(_valid(spark, folder, ["seq", "item_id"]))


def approximate_item_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per item (HyperLogLog++, 1% standard error)."""
    return profiling.approximate_item_reach(_deliveries(spark, folder, ["user_id", "item_id"]))


# ---- raw text lines -------------------------------------------------------------------------


def ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted raw lines as typed ratings (seq = line_id).

    Rejected lines go to a quarantine table in a new folder under the checkpoint folder, with
    file name, line number and reason.
    """
    lines = read_table(spark, folder, "rating_lines")
    lines_src.rating_line_rejects(lines).write.parquet(f"{new_work_folder(spark, 'ingest')}/quarantine")
    return lines_src.parse_rating_lines(lines)


def rating_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that cannot be parsed, where they came from and why."""
    return lines_src.rating_line_rejects(read_table(spark, folder, "rating_lines"))


def rating_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file: lines read, accepted and rejected by reason."""
    return lines_src.rating_file_summary(read_table(spark, folder, "rating_lines"))


# ---- coordinate cells -----------------------------------------------------------------------


def _accepted_cells(spark, folder) -> DataFrame:
    return cells_src.accepted_cells(read_table(spark, folder, "matrix_cells"))


def sparse_matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    """0-based summed cells with the number of entries summed."""
    return cells_src.sparse_entries(_accepted_cells(spark, folder))


def observed_matrix_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Summed cells whose value is not zero."""
    return cells_src.observed_entries(cells_src.sparse_entries(_accepted_cells(spark, folder)))


def matrix_cell_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate entries a decomposition cannot use, with the reason."""
    return cells_src.cell_rejects(read_table(spark, folder, "matrix_cells"))


def sparse_matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Dimensions, entries, distinct cells, non-zero cells and used rows and columns."""
    return cells_src.matrix_profile(_accepted_cells(spark, folder))


# ---- a trained model --------------------------------------------------------------------------


def _model(spark, folder):
    return read_table(spark, folder, "user_factors"), read_table(spark, folder, "item_factors")


def score_probe_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted rating for each requested pair; null when a vector is missing."""
    u, i = _model(spark, folder)
    return scoring.score_probe_pairs(read_table(spark, folder, "probe_pairs"), u, i)


def recommendations_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Scored requests with title, release year and genres."""
    u, i = _model(spark, folder)
    return scoring.recommendations_with_titles(
        read_table(spark, folder, "probe_pairs"), u, i, read_table(spark, folder, "titles")
    )


def predict_observed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction beside the summed observed rating of every rated pair."""
    u, i = _model(spark, folder)
    return scoring.predict_observed_cells(_valid(spark, folder), u, i)


def model_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error over non-zero cells, with scored and skipped cell counts."""
    u, i = _model(spark, folder)
    return scoring.model_squared_error(_valid(spark, folder), u, i)


def model_objective(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error over rating samples plus the L2 penalty (reg 0.01)."""
    u, i = _model(spark, folder)
    return scoring.model_objective(_valid(spark, folder), u, i, reg=0.01)


def factor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rated users and items the model cannot score."""
    u, i = _model(spark, folder)
    return scoring.factor_coverage(_valid(spark, folder), u, i)


def factor_table_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null, wrong-length and non-finite vectors per side, and the expected rank."""
    u, i = _model(spark, folder)
    return scoring.factor_table_check(u, i)


def top_items_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-scored unrated items for each rated user with a vector."""
    u, i = _model(spark, folder)
    rated = _deliveries(spark, folder, ["user_id", "item_id"]).distinct()
    users = scoring.usable_vectors(u, "user_id", "features").join(
        rated.select("user_id").distinct(), "user_id", "left_semi"
    )
    items = scoring.usable_vectors(i, "item_id", "features")
    return topk.top_items_per_user(users, items, rated, k=10)


def _trained_at(users: DataFrame, items: DataFrame):
    """The latest training time of both factor tables; null when they are empty."""
    return users.select("trained_at").unionByName(items.select("trained_at")).agg(F.max("trained_at")).first()[0]


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the pairs rated after training that were among their user's ten recommendations."""
    u, i = _model(spark, folder)
    rated = read_table(spark, folder, "ratings").where(ratings_src.is_valid_rating())
    return topk.recommendation_hits(
        rated.select("user_id", "item_id", "loaded_at"),
        scoring.usable_vectors(u, "user_id", "features"),
        scoring.usable_vectors(i, "item_id", "features"),
        _trained_at(u, i),
    )


def refresh_user_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of users who are new to the model or have rated since it was trained."""
    u, i = _model(spark, folder)
    return refresh.refresh_user_vectors(
        _valid(spark, folder, ("seq", "user_id", "item_id", "rating", "loaded_at")),
        scoring.usable_vectors(u, "user_id", "features"),
        scoring.usable_vectors(i, "item_id", "features"),
        _trained_at(u, i),
    )


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar items by cosine of their vectors, with the other item's title."""
    _, i = _model(spark, folder)
    sims = topk.similar_items(scoring.usable_vectors(i, "item_id", "features"), k=10)
    titles = read_table(spark, folder, "titles").select(
        F.col("item_id").alias("other_id"), F.col("title").alias("other_title")
    )
    return sims.join(titles, "other_id", "left").select(
        "item_id", "rank", "other_id", "similarity", "other_title"
    )


def export_factor_text(spark: SparkSession, folder: str) -> DataFrame:
    """Factor lines per side in ID order, written as text folders with the ID mapping beside."""
    u, i = _model(spark, folder)
    lines = export.factor_text_lines(u, i)
    out = new_work_folder(spark, "factor-text")
    export.write_side_text(lines, f"{out}/factors")
    export.write_side_text(export.id_dictionary_lines(u, i), f"{out}/ids")
    return lines


def export_id_dictionary_text(spark: SparkSession, folder: str) -> DataFrame:
    """``idx,id`` lines per side, matching the factor text numbering."""
    u, i = _model(spark, folder)
    lines = export.id_dictionary_lines(u, i)
    export.write_side_text(lines, f"{new_work_folder(spark, 'id-text')}/ids")
    return lines


def factor_matrix_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Item vectors as rows and user vectors transposed to columns, in index order."""
    u, i = _model(spark, folder)
    return export.factor_matrix_layout(u, i)


def export_predictions_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every user x item prediction, written as comma-separated text folders."""
    u, i = _model(spark, folder)
    out = f"{new_work_folder(spark, 'predictions')}/text"
    export.write_csv_folder(spark.createDataFrame([], topk.PREDICTION_SCHEMA), out)
    users, items = scoring.usable_vectors(u, "user_id", "features"), scoring.usable_vectors(i, "item_id", "features")
    for scored in topk.prediction_chunks(users, items):
        export.write_csv_folder(scored, out, mode="append")
    return export.read_csv_folder(spark, out, topk.PREDICTION_SCHEMA)
