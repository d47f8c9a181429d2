import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, perturb_words
from tests.support import rows

DOC_SCHEMA = "doc_id long, text string, lang string, n_chars long"
BENCHMARK_ITEM = prose(9, 30)


def test_each_stage_processes_previous_stage_output(spark, table, cluttered, folder_of):
    texts = {
        1: prose(1, 200),
        2: prose(1, 200),
        3: perturb_words(prose(1, 200), 1, 2),
        4: f"{prose(2, 80)} {BENCHMARK_ITEM}",
        # Dummy password for testing only.
        5: f"{prose(3, 80)} password=made-up-123",
        6: prose(4, 8) * 30,
        7: prose(5, 100_000),
        None: prose(6, 50),
    } | dict(enumerate(EDGE_CASE_TEXTS, 10))
    input_rows = [
        (doc_id, text, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    docs_df = cluttered(DOC_SCHEMA, input_rows + input_rows[:1])
    input_dir = folder_of(
        documents=docs_df,
        benchmark=table("item_id long, text string", (1, BENCHMARK_ITEM)),
    )

    ids_by_stage, current_df = {}, docs_df
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current_df = stage(spark, current_df, input_dir)
        assert current_df.dtypes == docs_df.dtypes
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(current_df, "doc_id")]
    assert ids_by_stage == {
        "quality_rules": [None, 1, 1, 2, 3, 4, 5, 7],
        "near_duplicates": [None, 1, 4, 5, 7],
        "decontamination": [None, 1, 5, 7],
        "secret_scan": [None, 1, 5, 7],
    }
    redacted_text = f"{prose(3, 80)} [SECRET]"
    assert rows(current_df.filter("doc_id = 5"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    assert rows(
        corpus_pipeline.run(spark, input_dir).filter("start = 0"), "doc_id"
    ) == [(None,), (1,), (5,), (7,)]


def test_empty_input_returns_no_rows(spark, table, folder_of):
    input_dir = folder_of(
        documents=table(DOC_SCHEMA), benchmark=table("item_id long, text string")
    )
    assert rows(corpus_pipeline.run(spark, input_dir)) == []
