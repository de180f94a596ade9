"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then exact copies, then near copies; what is left is sampled to target
token shares and packed.  Each stage reads all that its predecessor kept, and its result is
written as Parquet, so a lost executor or a restart costs one stage at most.

Rows are told apart by a number of their own, since a doc_id may be missing or given twice.  Which
copy of a text stays follows from the order of the rows, not from their doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafactor.llm.exact_dedup import exact_duplicates
from stratafactor.llm.mixing import mix_to_targets
from stratafactor.llm.near_dedup import near_duplicates
from stratafactor.llm.packing import default_tokenizer_file, pack_documents
from stratafactor.llm.toxicity import fit_toxicity, in_held_out_fold, score_toxicity
from stratafactor.session import materialize, read_table


ROW = "pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, which later stages find in place.

    It is the row's place in its file behind the number of the file, so reading again, in whatever
    partitions, gives the same numbers.  ``docs`` must come straight from files.
    """
    if ROW in docs.columns:
        return docs
    path = F.col("_metadata.file_path")
    files = sorted(r[0] for r in docs.select(path).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_file long, _path string")
    placed = docs.select("*", path.alias("_path"), F.col("_metadata.row_index").alias("_place"))
    number = F.shiftleft("_file", 40) + F.col("_place")
    return placed.join(F.broadcast(numbers), "_path").select(*docs.columns, number.alias(ROW))


def _by_row(docs: DataFrame) -> DataFrame:
    """What an operator reads, with the row's number as its doc_id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _without(docs: DataFrame, decisions: DataFrame, dropped: str) -> DataFrame:
    """``docs`` less the rows whose number, the doc_id of ``decisions``, has ``dropped`` set."""
    return docs.join(decisions.where(dropped).select(F.col("doc_id").alias(ROW)), ROW, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from the ``labels`` table."""
    labels = read_table(spark, folder, "labels").where(~in_held_out_fold(F.col("doc_id")))
    model, docs = fit_toxicity(docs, labels), _numbered(docs)
    return _without(docs, score_toxicity(_by_row(docs), model), "score >= 0.5")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, letter case of A-Z aside."""
    docs = _numbered(docs)
    return _without(docs, exact_duplicates(_by_row(docs)), "not kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by a shingle similarity of 0.8 or more."""
    docs = _numbered(docs)
    return _without(docs, near_duplicates(_by_row(docs)), "not kept")


def sample_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample whose expected token shares meet the targets for sources, languages and topics."""
    return mix_to_targets(docs).where("sampled").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", sample_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
