"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import corpus_pipeline
from evenkeel.llm.bpe import decode_documents
from evenkeel.sources.files import Journal, list_names
from evenkeel.sources.scratch import materialize
from tests.llm import samples
from tests.llm.samples import DOCUMENT_SCHEMA, replace_words, generate_text
from tests.support import row_multiset, stopping

CLEAN_DOCUMENTS = [
    (100 + n, generate_text(f"clean {n}", 80, lang), lang, "web", 0)
    for n, lang in enumerate(["aa", "bb", "cc"] * 20)
]
DIRTY_DOCUMENTS = [
    (200, "12 34 -- 56", "aa", "web", 0),
    (201, replace_words(CLEAN_DOCUMENTS[0][1], 1, 0), "aa", "books", 0),
    (202, f"{generate_text('mail', 60)} ann@mail.example.com", "aa", "letters", 0),
]


def test_each_stage_transforms_data_and_preserves_columns(spark, frame, odd_documents):
    docs_df = odd_documents.union(
        frame(CLEAN_DOCUMENTS + DIRTY_DOCUMENTS, DOCUMENT_SCHEMA)
    )
    docs_df = input_df = samples.with_clashing_columns(
        docs_df, "score", "kept", "rate", "copy_no", "pii"
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, ""), name)
        assert samples.keeps_clashing_columns(docs_df.drop("token_ids").collect())
    identified_df, deduped_df, redacted_df, mixed_df, encoded_df = results.values()
    assert all(
        df.dtypes == input_df.dtypes
        for df in (identified_df, deduped_df, redacted_df, mixed_df)
    )

    def count_ids(df):
        return row_multiset(df.select("doc_id"))

    assert count_ids(input_df) - count_ids(identified_df) == dict.fromkeys(
        [(3,), (4,), (5,), (None,), (200,)], 1
    )
    assert count_ids(identified_df) - count_ids(deduped_df) == dict.fromkeys(
        [(1,), (2,), (7,), (201,)], 1
    )
    ((doc_id, text),) = row_multiset(redacted_df["doc_id", "text"]) - row_multiset(
        deduped_df["doc_id", "text"]
    )
    assert (
        doc_id == 202
        and text.endswith(" <EMAIL>")
        and redacted_df.filter("n_chars != length(text)").isEmpty()
    )
    assert (
        row_multiset(mixed_df).keys() <= row_multiset(redacted_df).keys()
        and count_ids(mixed_df)[(202,)] > 1
    )
    decoded_df = decode_documents(encoded_df, corpus_pipeline.load_vocabulary())
    assert row_multiset(decoded_df["doc_id", "text"]) == row_multiset(
        mixed_df["doc_id", "text"]
    )


def test_interrupted_run_on_empty_corpus_resumes_and_returns_no_tokens(
    spark, frame, tmp_path, output
):
    frame([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    with stopping(
        Journal, "append", when=lambda journal, progress: "mixing" in progress
    ):
        corpus_pipeline.build(spark, str(tmp_path), output)
    result_df = corpus_pipeline.build(spark, str(tmp_path), output)
    assert result_df.isEmpty() and {"doc_id", "token_ids", "n_tokens"} <= set(
        result_df.columns
    )
    attempts = [name.rsplit("_", 1)[0] for name in list_names(spark, output)]
    assert attempts == [
        "bpe",
        "language_id",
        "mixing",
        "mixing",
        "near_dedup",
        "pii",
        "progress",
    ]
