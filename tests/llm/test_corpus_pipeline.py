"""The pipeline over a small table: every stage decides, and clean documents arrive."""

from __future__ import annotations

import corpus_pipeline
from emporia.llm.packing import END_ID
from emporia.llm.tokens import encode, tokenizer_file


def test_stages_keep_clean_documents(spark, sf_small):
    folder = sf_small
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs, counts = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    ids = {}
    for r in packed.orderBy("doc_id", "start").collect():
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert ids == {r.doc_id: [*encode(r.text or "", tokenizer_file()).tolist(), END_ID] for r in docs.collect()}


def test_short_benchmark_items_drop_no_document(spark, scratch_dir):
    texts = ["yes it was a fine day", "so what is the capital of spain anyway", "one two three four five six seven eight nine ten"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "Yes"), (2, "What is the capital of France?"), (3, "One two three four five six seven eight nine ten")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, scratch_dir).collect()} == {0, 1}
    assert corpus_pipeline.mask_identifiers(spark, docs, scratch_dir).columns == docs.columns
