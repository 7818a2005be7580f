"""The whole corpus pipeline over a small corpus that the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline
from tillstar.sources.tables import new_run_dir


def test_pipeline_keeps_clean_documents_and_only_those(spark):
    rng = random.Random(3)

    def text(n):
        return " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))

    clean = [(i, text(120), "web") for i in range(400)]
    # A made-up insult marks the toxic texts.
    toxic = [(1000 + i, f"{text(40)} zorkulan {text(40)} zorkul", "web") for i in range(120)]
    passage = text(30)
    leaks = [(2000 + i, f"{text(50)} {passage} {text(50)}", "web") for i in range(3)]
    copies = [(3000 + i, clean[i][1], "web") for i in range(20)]
    unnamed = [(None, text(90), "web"), (None, f"{text(40)} zorkulan {text(20)} zorkulan", "web"), (None, clean[0][1], "web")]
    root = new_run_dir(spark, "corpus")
    tables = {
        "documents": (clean + toxic + leaks + copies + unnamed, "doc_id long, text string, source string"),
        "labels": ([(i, 1, int(i >= 1000)) for i, *_ in clean + toxic], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, passage)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    out = [r.doc_id for r in corpus_pipeline.run(spark, root).collect()]
    named = {i for i in out if i >= 0}
    # One source takes all that is offered, so each clean document is there; the copy without an id
    # has a smaller one than its twin, and takes its place.
    assert named == {i for i, *_ in clean} - {0}
    assert len(set(out)) - len(named) == 2
