"""Verify that results are unchanged when tasks fail partway through and are retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ledgerline.llm import exact_copies, frequent_phrases, hard_negatives
from ledgerline.llm.collocations import PhraseRules, top_collocations
from tests.llm.corpora import assign_ids, prose
from tests.llm.test_collocations import DOC_SCHEMA, reference_collocations
from tests.llm.test_exact_copies import reference_exact_duplicates
from tests.llm.test_hard_negatives import VECTOR_SCHEMA, reference_hard_negatives
from tests.support import assert_same_rows


@pytest.fixture
def dying_in(monkeypatch, tmp_path):
    """Fail the first attempt of each task on its second call to the patched function."""

    def inject_failure(module, name):
        original, calls = getattr(module, name), []

        def fail_on_second_call(*args):
            calls.append(None)
            if len(calls) == 2 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise RuntimeError("a failure made up for the test")
            return original(*args)

        monkeypatch.setattr(module, name, fail_on_second_call)

    yield inject_failure
    assert (tmp_path / "died").exists()


def test_task_retry_does_not_double_count_duplicates(corpus, dying_in, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    dying_in(exact_copies, "_merge_neighbours")
    docs = assign_ids([prose(seed % 40, 8) for seed in range(300)])
    assert_same_rows(
        exact_copies.find_duplicate_groups(corpus(docs)),
        reference_exact_duplicates(docs, min),
    )


def test_task_retry_does_not_double_count_phrases(cluttered, dying_in, monkeypatch):
    monkeypatch.setattr(frequent_phrases, "CHUNK_BYTES", 4000)
    monkeypatch.setattr(frequent_phrases, "ROWS_PER_MERGE", 1)
    dying_in(frequent_phrases, "_added_up")
    docs = [(seed, prose(seed, 200, 30), "en") for seed in range(40)]
    assert_same_rows(
        top_collocations(cluttered(DOC_SCHEMA, docs), 50),
        reference_collocations(docs, 50, PhraseRules()),
    )


def test_task_retry_does_not_drop_hard_negatives(table, dying_in):
    dying_in(hard_negatives, "_best")
    rng = random.Random(3)
    vectors = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(9)], rng.choice("abc"))
        for vec_id in range(200)
    ]
    triplets_df = hard_negatives.mine_hard_negatives(
        table(VECTOR_SCHEMA, *vectors), F.col("vec_id") % 10 == 0
    )
    assert_same_rows(
        triplets_df,
        reference_hard_negatives(vectors, 10, hard_negatives.MiningConfig()),
    )
