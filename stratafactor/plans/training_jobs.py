"""Training jobs over rating tables: each takes ``(spark, folder)`` and returns a DataFrame.

The run state of every job (encoded ratings, initial factors, factors after each iteration)
lives in a fresh folder under ``spark.checkpoint.dir``; exported tables and text go beside it.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratafactor.functions.vectors import dot
from stratafactor.operators import dictionary as dic
from stratafactor.operators.blocks import balanced_blocks, block_dictionary
from stratafactor.operators.export import number_line
from stratafactor.plans import training as tr
from stratafactor.plans.adaptive import factorize_adaptive
from stratafactor.session import new_work_folder, read_table, stored, write_and_read
from stratafactor.sources import lines as lines_src
from stratafactor.sources import ratings as ratings_src


def prepare(valid: DataFrame, folder: str, equal_blocks: int | None = None):
    """Dictionary (written to ``{folder}/ids``) and encoded ratings of valid ratings.

    With ``equal_blocks`` IDs are numbered by blocks of nearly equal load, see
    :func:`blocks.block_dictionary`.

    The ratings are kept in ``{folder}/valid``.  A job resumed with the same folder goes on with
    them, so every ID keeps its index whatever has arrived since.
    """
    valid = ratings_src.require_rows(stored(valid, f"{folder}/valid"), "training")
    if equal_blocks:
        d = block_dictionary(balanced_blocks(dic.rating_counts(valid), equal_blocks), equal_blocks, f"{folder}/ids")
    else:
        d = dic.id_dictionary(valid, f"{folder}/ids")
    return d, dic.encode_ratings(valid, d)


def train_and_decode(valid: DataFrame, settings: tr.Settings, folder: str, equal_load: bool = False, **kw):
    """Train on valid ratings; returns ``(keyed factors (side, id, features), run, dict)``.

    Runs that diverge are repeated with other random draws, see :func:`training.until_finite`.  With
    ``equal_load`` users and items stay in blocks of nearly equal load, and in iteration t the users of
    block b meet the items of block b + t, in place of random buckets.
    """
    d, enc = prepare(valid, folder, settings.blocks if equal_load else None)
    if equal_load:
        kw["schedule"] = tr.rotating_schedule(settings.blocks, shift=-1)
    run, _ = tr.until_finite(
        lambda own, path: tr.factorize(enc, d, own, path, **kw), settings, f"{folder}/run", valid.sparkSession
    )
    keyed = dic.decode_factors(run.factors.select("side", "idx", "features"), d)
    return keyed, run, d


def write_factor_tables(keyed: DataFrame, folder: str) -> None:
    """Write ``{folder}/user_factors`` (user_id, features) and ``{folder}/item_factors``."""
    spark = keyed.sparkSession
    for side in ("user", "item"):
        keyed.where(F.col("side") == side).select(
            F.col("id").alias(f"{side}_id"), "features"
        ).write.mode("overwrite").parquet(f"{folder}/{side}_factors")


def train_ratings_table(
    spark: SparkSession, ratings: DataFrame, settings: tr.Settings, folder: str, **kw
) -> DataFrame:
    """The ratings training job.

    Quarantines records with a null or NaN rating, writes both ID dictionaries, trains with
    ``settings`` (persisting factors after each iteration so a restart resumes), writes the
    user and item factor tables keyed by original ID, and returns ``(side, id, features)``.
    """
    ratings_src.rating_quarantine(ratings).write.mode("overwrite").parquet(f"{folder}/quarantine")
    valid = ratings_src.valid_ratings(ratings)
    keyed, _, _ = train_and_decode(valid, settings, folder, **kw)
    keyed = write_and_read(keyed, f"{folder}/factors")
    write_factor_tables(keyed, folder)
    return keyed


def train_factors_from_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Factors of the ratings table with the default settings (5, 5, 5, 0.6, 0.01)."""
    return train_ratings_table(
        spark, read_table(spark, folder, "ratings"), tr.DEFAULT_SETTINGS,
        new_work_folder(spark, "train"),
    )


def train_factors_example_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Factors of the ratings table with the example settings (30, 20, 10, 0.6, 0.1)."""
    return train_ratings_table(
        spark, read_table(spark, folder, "ratings"), tr.EXAMPLE_SETTINGS,
        new_work_folder(spark, "train-example"),
    )


def train_adaptive(ratings: DataFrame, settings: tr.Settings, folder: str, **kw) -> DataFrame:
    """Train on a ratings table with a step size that follows the error, and return the log.

    The vectors go to ``{folder}/user_factors`` and ``{folder}/item_factors``, keyed by original ID.  A
    stopped run goes on when called again with the same folder.
    """
    ids, encoded = prepare(ratings_src.valid_ratings(ratings), folder)
    run = factorize_adaptive(encoded, ids, settings, f"{folder}/run", **kw)
    write_factor_tables(dic.decode_factors(run.factors.select("side", "idx", "features"), ids), folder)
    return run.log


def train_factors_adaptive_step(spark: SparkSession, folder: str) -> DataFrame:
    """Step size, decision and objective of each iteration with the example settings."""
    return train_adaptive(read_table(spark, folder, "ratings"), tr.EXAMPLE_SETTINGS, new_work_folder(spark, "train-adaptive"))


def train_text_lines(
    spark: SparkSession,
    lines: DataFrame,
    iterations: int,
    blocks: int,
    factors: int,
    decay: float,
    reg: float,
    folder: str,
) -> DataFrame:
    """The command-line training job on raw ``user,item,rating`` lines.

    Rejected lines go to ``{folder}/quarantine`` with file name, line number and reason.
    Accepted lines train in line order with the five settings.  Item and user factors are
    written as text, one line per training index, to ``{folder}/item_factors_text`` and
    ``{folder}/user_factors_text``; the training time is recorded in ``{folder}/timing``.
    """
    return _train_lines(spark, lines, tr.Settings(iterations, blocks, factors, decay, reg), folder)[0]


def _train_lines(spark: SparkSession, lines: DataFrame, settings: tr.Settings, folder: str):
    started = time.time()
    lines_src.rating_line_rejects(lines).write.mode("overwrite").parquet(f"{folder}/quarantine")
    valid = lines_src.parse_rating_lines(lines)
    keyed, run, ids = train_and_decode(valid, settings, folder)
    for side in ("item", "user"):
        (
            run.factors.where(F.col("side") == side)
            .orderBy("idx")
            .select(number_line(F.col("features")).alias("line"))
            .write.mode("overwrite")
            .text(f"{folder}/{side}_factors_text")
        )
    keyed = write_and_read(keyed, f"{folder}/factors")
    elapsed = time.time() - started
    spark.createDataFrame([(float(elapsed),)], "training_seconds double").write.mode(
        "overwrite"
    ).parquet(f"{folder}/timing")
    print(f"training took {elapsed:.1f} s")
    return keyed, run, ids


def train_from_files(
    spark: SparkSession, path: str, iterations: int, blocks: int, factors: int, decay: float, reg: float, folder: str
) -> DataFrame:
    """The command-line training job on headerless ``user,item,rating`` text files read from ``path``.

    Lines train in file name and line order.  ``folder`` receives all that :func:`train_text_lines`
    writes.  One row reports accepted and rejected lines, users, items, the error on observed
    cells before and after training, and the seconds of the whole job.
    """
    started = time.time()
    lines = write_and_read(lines_src.read_line_files(spark, path), f"{folder}/lines")
    _, run, ids = _train_lines(spark, lines, tr.Settings(iterations, blocks, factors, decay, reg), folder)
    encoded = spark.read.parquet(f"{run.folder}/encoded")
    before = tr.final_error(encoded, ids, spark.read.parquet(f"{run.folder}/init"))
    after = tr.final_error(encoded, ids, run.factors)
    rejected = spark.read.parquet(f"{folder}/quarantine").count()
    return spark.createDataFrame(
        [(encoded.count(), rejected, ids.n_users, ids.n_items, before, after, time.time() - started)],
        "n_ratings bigint, n_rejected bigint, n_users bigint, n_items bigint, "
        "initial_error double, final_error double, seconds double",
    )


def iteration_times(valid: DataFrame, block_counts: list[int], settings: tr.Settings, folder: str) -> DataFrame:
    """Seconds that one training iteration takes with each number of blocks.

    All start from the same vectors.  The clock runs from the draw of the blocks until the new
    vectors are written.  ``ratings_used`` falls as blocks grow in number, so compare times beside
    it.  An untimed iteration goes first.
    """
    spark = valid.sparkSession
    ids, encoded = prepare(valid, folder)
    encoded = write_and_read(encoded, f"{folder}/encoded")
    start = tr.initial_factors(tr.index_table(ids), settings.rank, settings.seed)
    start = write_and_read(tr.with_rating_counts(start, encoded), f"{folder}/start")
    total, rows = encoded.count(), []
    for run, blocks in enumerate([block_counts[0], *block_counts]):
        own, schedule = replace(settings, blocks=blocks), tr.random_schedule(blocks, settings.seed)
        keys = tr.block_partition_keys(spark, blocks)
        began = time.perf_counter()
        tr.next_factors(encoded, start, own, schedule, 0, 0, keys).write.parquet(f"{folder}/run={run}")
        seconds = time.perf_counter() - began
        rows.append((blocks, total, tr.stratum_counts(encoded, 1, schedule).first()["ratings_used"], seconds))
    return spark.createDataFrame(rows[1:], "blocks int, n_ratings bigint, ratings_used bigint, seconds double")


def training_time_by_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Time of one default iteration on the ratings table with 5, 20 and 80 blocks."""
    valid = ratings_src.valid_ratings(read_table(spark, folder, "ratings"))
    return iteration_times(valid, [5, 20, 80], tr.DEFAULT_SETTINGS, new_work_folder(spark, "block-times"))


def train_factors_from_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text training job with the default settings on the raw rating lines."""
    d = tr.DEFAULT_SETTINGS
    return train_text_lines(
        spark, read_table(spark, folder, "rating_lines"),
        d.iterations, d.blocks, d.rank, d.decay, d.reg, new_work_folder(spark, "train-text"),
    )


def _encoded(spark, folder, work):
    valid = ratings_src.valid_ratings(read_table(spark, folder, "ratings"))
    return prepare(valid, work)


def initial_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded starting vectors (rank 5, uniform on [0, 1)) for every user and item index."""
    work = new_work_folder(spark, "init")
    d, _ = _encoded(spark, folder, work)
    return tr.initial_factors(tr.index_table(d), tr.DEFAULT_SETTINGS.rank, tr.DEFAULT_SETTINGS.seed)


def block_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket of every user and item index for each of 5 iterations, 5 buckets."""
    s = tr.DEFAULT_SETTINGS
    d, _ = _encoded(spark, folder, new_work_folder(spark, "blocks"))
    return tr.block_assignment(tr.index_table(d), s.iterations, tr.random_schedule(s.blocks, s.seed))


def equal_load_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Users and items of the ratings table in 20 blocks of nearly equal load."""
    valid = ratings_src.valid_ratings(read_table(spark, folder, "ratings"))
    return balanced_blocks(dic.rating_counts(valid), tr.EXAMPLE_SETTINGS.blocks)


def stratum_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings used in each of 5 iterations with 5 buckets, and their block."""
    s = tr.DEFAULT_SETTINGS
    _, enc = _encoded(spark, folder, new_work_folder(spark, "strata"))
    return tr.stratum_ratings(enc, s.iterations, tr.random_schedule(s.blocks, s.seed))


def stratum_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings used per iteration and the running total before it (5 iterations, 5 buckets)."""
    s = tr.DEFAULT_SETTINGS
    _, enc = _encoded(spark, folder, new_work_folder(spark, "strata"))
    return tr.stratum_counts(enc, s.iterations, tr.random_schedule(s.blocks, s.seed))


def training_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error on observed cells after each iteration of default training; 0 = untrained."""
    return training_curve_of(spark, read_table(spark, folder, "ratings"), new_work_folder(spark, "loss-curve"))


def settings_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Initial and final error under the default and the example settings.

    ``diverged_runs`` counts the runs with other random draws that did not stay finite before the
    one reported.
    """
    work = new_work_folder(spark, "settings")
    d, enc = _encoded(spark, folder, work)
    enc = write_and_read(enc, f"{work}/encoded")
    cells = tr.observed_cells(enc, d, f"{work}/cells")
    rows = []
    for name, s in (("default", tr.DEFAULT_SETTINGS), ("example", tr.EXAMPLE_SETTINGS)):
        run, diverged = tr.until_finite(
            lambda own, path: tr.factorize(enc, d, own, path, copy=False), s, f"{work}/{name}", spark
        )
        before, after = (
            tr.cells_squared_error(cells, vectors)
            for vectors in (spark.read.parquet(f"{run.folder}/init"), run.factors)
        )
        rows.append((name, s.iterations, s.blocks, s.rank, s.reg, before, after, diverged))
    return spark.createDataFrame(
        rows,
        "setting string, iterations int, blocks int, rank int, reg double, "
        "initial_error double, final_error double, diverged_runs int",
    )


def resume_interrupted_training(spark: SparkSession, folder: str) -> DataFrame:
    """Stop default training after 2 iterations, resume it, and compare with a straight run.

    Returns the resumed run's ``(side, id, features)`` with ``same_as_uninterrupted``,
    true when the vector equals the uninterrupted run's exactly.
    """
    work = new_work_folder(spark, "resume")
    d, enc = _encoded(spark, folder, work)

    def train_twice(own, path):
        first = tr.factorize(enc, d, own, f"{path}/interrupted", stop_after=2)
        if first.completed != min(2, own.iterations):
            raise RuntimeError("the interrupted run did not stop where asked")
        return tr.factorize(enc, d, own, f"{path}/interrupted"), tr.factorize(enc, d, own, f"{path}/straight")

    (resumed, straight), _ = tr.until_finite(train_twice, tr.DEFAULT_SETTINGS, f"{work}/runs", spark)
    a = dic.decode_factors(resumed.factors.select("side", "idx", "features"), d)
    b = dic.decode_factors(straight.factors.select("side", "idx", "features"), d).withColumnRenamed(
        "features", "_ref"
    )
    return a.join(b, ["side", "id"], "full").select(
        "side", "id", "features", F.coalesce(F.col("features") == F.col("_ref"), F.lit(False)).alias("same_as_uninterrupted")
    )


def usable_ratings(ratings: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid ratings; with ``dedupe=False`` rows sharing a seq are all kept as samples."""
    if dedupe:
        return ratings_src.valid_ratings(ratings)
    return ratings.select(*ratings_src.RATING_COLUMNS).where(ratings_src.is_valid_rating())


def training_curve_of(
    spark: SparkSession, ratings: DataFrame, work: str, dedupe: bool = True
) -> DataFrame:
    """Loss curve of default training on a ratings table ``(seq, user_id, item_id, rating)``.

    With ``dedupe=False`` every row is a sample even when seqs repeat (derived tables whose
    repeated rows are distinct events).
    """
    valid = usable_ratings(ratings, dedupe)
    d, enc = prepare(valid, work)
    enc = write_and_read(enc, f"{work}/encoded")
    cells = tr.observed_cells(enc, d, f"{work}/cells")
    curve, _ = tr.until_finite(
        lambda own, path: tr.loss_curve(enc, d, own, path, cells=cells), tr.DEFAULT_SETTINGS, f"{work}/run", spark
    )
    return curve


def split_latest(valid: DataFrame, one_in: int = 5) -> tuple[DataFrame, DataFrame]:
    """Each user's latest ratings, one in ``one_in`` rounded down, apart from the rest: (rest, latest)."""
    own = Window.partitionBy("user_id")
    ranked = valid.withColumn("_from_last", F.row_number().over(own.orderBy(F.desc("seq")))).withColumn(
        "_latest", F.col("_from_last") <= F.floor(F.count("*").over(own) / one_in)
    )
    return tuple(ranked.where(side).drop("_from_last", "_latest") for side in ("not _latest", "_latest"))


def heldout_error(ratings: DataFrame, settings: tr.Settings, folder: str) -> DataFrame:
    """Train without each user's latest ratings and measure the squared error on those.

    Nothing of the held-out ratings reaches the training job.  A held-out rating is scored when
    its item occurs in the training part.  One row: ``n_train``, ``n_heldout``, ``n_scored``,
    ``initial_error`` with the start vectors and ``squared_error`` with the trained ones.
    """
    rest, latest = split_latest(ratings_src.valid_ratings(ratings))
    rest, latest = write_and_read(rest, f"{folder}/train"), write_and_read(latest, f"{folder}/heldout")
    trained, run, ids = train_and_decode(rest, settings, folder)
    start = ratings.sparkSession.read.parquet(f"{run.folder}/init").select("side", "idx", "features")
    vectors = trained.join(
        dic.decode_factors(start, ids).withColumnRenamed("features", "start"), ["side", "id"]
    )
    users, items = (
        vectors.where(F.col("side") == side).select(
            F.col("id").alias(f"{side}_id"), F.col("features").alias(f"{side}_end"), F.col("start").alias(f"{side}_start")
        )
        for side in ("user", "item")
    )
    errors = (F.pow(F.col("rating") - dot(f"user_{k}", f"item_{k}"), 2) for k in ("start", "end"))
    scored = latest.join(items, "item_id").join(users, "user_id").agg(
        F.count("*").alias("n_scored"),
        *(F.coalesce(F.sum(e), F.lit(0.0)).alias(n) for e, n in zip(errors, ("initial_error", "squared_error"), strict=True)),
    )
    return rest.agg(F.count("*").alias("n_train")).join(latest.agg(F.count("*").alias("n_heldout"))).join(scored)


def heldout_rating_error(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of default training on the ratings table."""
    return heldout_error(read_table(spark, folder, "ratings"), tr.DEFAULT_SETTINGS, new_work_folder(spark, "heldout"))
