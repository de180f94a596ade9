"""Sessions and small tables for the corpus operators."""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpus-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls in every column, empty, long and repeated texts, and a clashing name."""
    base = [f"word{k}" for k in range(40)]
    rows = [
        (1, " ".join(base), "en", "a", None),
        (2, " ".join(base).upper(), "en", "a", "x"),
        (3, " ".join([*base, "more"]), "en", None, "x"),
        (4, None, None, None, None),
        (5, "", "en", "a", None),
        (6, " \n\t ", "de", "b", None),
        (7, "drei Wörter hier", "de", "b", None),
        (8, "drei  wörter\nhier", "de", "b", None),
        (9, "x" * 5000 + " " + "long text with many words " * 4000, "en", "b", None),
        (None, " ".join(base), "en", "a", None),
        (10, "1 2 3 4 5 6 7", None, "c", None),
        (10, "1 2 3 4 5 6 7", None, "c", None),
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
