"""The corpus pipeline from end to end over a small table."""

from __future__ import annotations

import sentencepiece

import corpus_pipeline
from aerolake.llm.tables import default_model
from tests.llm.builders import corpus


def test_stages_pass_documents_on(spark, scratch):
    corpus(spark).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    counts = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, scratch)
        assert docs.dtypes == corpus(spark, []).dtypes
        docs.write.parquet(f"{scratch}/{i}.parquet")
        docs = spark.read.parquet(f"{scratch}/{i}.parquet")
        counts.append(docs.count())
    # Lines go but documents stay in the second stage; copies go in the third.
    assert counts[0] > counts[1] == counts[2] > counts[3] > 0
    encoded = corpus_pipeline.run(spark, scratch).collect()
    assert len(encoded) == counts[4]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in encoded:
        assert r["ids"] == library.encode(texts[r.doc_id] or "")
        assert r.decoded == library.decode(r["ids"])


def test_no_documents(spark, scratch):
    corpus(spark, []).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
