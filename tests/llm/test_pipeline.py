"""The pipeline over made-up documents: odd rows, clashing columns, and what a run leaves behind."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.session import shared_dir

CLEAN = (
    "The harbour town wakes early on market days. Fishermen bring their catch to the old hall, and the baker opens {0} minutes "
    "before dawn. Visitors who arrive by train walk along the river, where willows hang over the water and children feed the ducks. "
    "In the afternoon a small band plays near the {1} fountain while people talk about the weather, the harvest and the next {2} fair."
)
EXTRA = ("quality", "accepted", "leaks", "spans", "score", "component_id")  # names that the operators use as well


def _folder(spark, rows):
    folder = tempfile.mkdtemp(prefix="starloom-corpus-")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").withColumns({c: F.lit("own") for c in EXTRA})
    docs.write.parquet(f"{folder}/documents.parquet")
    item = "Which of these seven painted wooden boats was the first to cross the wide northern lake in the winter of that year"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, item


@pytest.fixture(scope="module")
def corpus(spark):
    clean = [(i, CLEAN.format(i, f"green{i} stone{i}", f"village{i}"), "en", "web", 400) for i in range(30)]
    folder, item = _folder(spark, [])
    odd = [
        (100, None, None, None, None), (101, "", None, None, 0), (102, " \t", "en", None, 2), (103, clean[3][1], "en", "web", 400),
        clean[4], (104, clean[5][1] + " " + item, "en", "web", 500), (105, clean[6][1] * 500, "en", None, None),
        (106, CLEAN.format("x", "y", "z") + " Write to ann.lee@mail.example today.", "en", "web", 450),
    ]
    return _folder(spark, [*clean, *odd])[0]


def test_every_stage_keeps_its_columns_and_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.select(*EXTRA).distinct().collect()} <= {("own",) * len(EXTRA)}, name
        assert stage(spark, docs.limit(0), corpus).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, corpus).count() == docs.count()


def test_a_run_leaves_only_its_result(spark, corpus):
    before = set(glob.glob(f"{shared_dir(spark)}/starloom/*"))
    found = [r.doc_id for r in corpus_pipeline.run(spark, corpus).collect()]
    assert len(found) == len(set(found)) and not {100, 101, 102, 104} & set(found)
    assert len(set(glob.glob(f"{shared_dir(spark)}/starloom/*")) - before) == 1
