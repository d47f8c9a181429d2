import pytest
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.llm.tokens import vocabulary_path
from tests.llm.corpora import DOC_SCHEMA

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "start",
        "end",
        "size",
        "key",
        "count",
        "kept",
        "found",
        "spans",
        "bytes",
        "ids",
        "position",
        "content",
    ),
    *(
        "node",
        "root",
        "copies",
        "learn",
        "quoting",
        "page",
        "host",
        "rule",
        "verdict",
        "part",
        "said",
        "odd.name",
    ),
)


@pytest.fixture
def cluttered(table):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""

    def create_df(schema, rows):
        return (
            table(schema, *rows)
            .repartition(3)
            .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
        )

    return create_df


@pytest.fixture
def corpus(cluttered):
    return lambda rows: cluttered(DOC_SCHEMA, rows)


@pytest.fixture
def nothing_broadcast(many_partitions, monkeypatch):
    """Force the query plans used when every lookup table is too large to broadcast."""
    monkeypatch.setattr(session, "BROADCAST_ROWS", -1)


@pytest.fixture(scope="session")
def word_tokenizer():
    return vocabulary_path("word_bpe_49k.json")
