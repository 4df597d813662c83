"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from farestage.scratch import materialize
from tests.llm.corpora import documents, replace_random_words, random_text, make_df

ITEM = random_text("item", 20)
PASSAGE = random_text("passage", 60)
CLEAN_TEXTS = {
    n: random_text(n, 150, "abcdefghijklmnop" if n % 2 else "qrstuvwxyz")
    for n in range(40)
}


def write_corpus(spark, data_dir, rows) -> str:
    doc_rows = [
        (doc_id, text, text and ("xx" if "q" in text else "aa"), 0)
        for doc_id, text in rows
    ]
    docs_df = documents(spark, doc_rows, lang=pa.string(), n_chars=pa.int64())
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = make_df(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path, plain_ids):
    unique_texts = {
        60: f"{random_text(60, 150)}<",
        61: f"{random_text(61, 150)}>",
        None: random_text(62, 50_000),
    }
    rows = [
        *CLEAN_TEXTS.items(),
        *((50, None), (51, ""), (52, "12 34")),
        *(
            (1, CLEAN_TEXTS[1]),
            (53, CLEAN_TEXTS[3]),
            (54, replace_random_words(CLEAN_TEXTS[5], 2, 1)),
        ),
        *(
            (60, unique_texts[60] + PASSAGE),
            (61, unique_texts[61] + PASSAGE),
            (None, unique_texts[None]),
        ),
        (70, f"{random_text(70, 150)} {ITEM}"),
    ]
    data_dir = write_corpus(spark, tmp_path, rows)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), dropped_ids in zip(
        filters, ({50, 51, 52}, {53, 54}, set(), {70}), strict=True
    ):
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text))
        for doc_id, text in (CLEAN_TEXTS | unique_texts).items()
    }
    tokens_by_doc = {}
    for segment in pack(spark, docs_df, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.token_ids, "<u4")
        )
    assert tokens_by_doc == {
        doc_id: plain_ids(text) for doc_id, text in (CLEAN_TEXTS | unique_texts).items()
    }


@pytest.mark.parametrize("chosen", [None, "16m"])
def test_uses_default_batch_size_unless_configured(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(corpus_pipeline.BATCH_SETTING, chosen)
    corpus_pipeline.keep_known_languages(
        session, documents(session, [], lang=pa.string()), ""
    )
    assert session.conf.get(corpus_pipeline.BATCH_SETTING) == (
        chosen or corpus_pipeline.BATCH_SIZE
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
