"""All keys, passwords and digests in this module are fake test data."""

import base64
import hashlib
import random
import re
import string
import uuid
from pathlib import Path

import pytest

from ledgerline.llm.queries import RANKS, secret_scan
from ledgerline.llm.secret_scan import SecretScanner, find_secrets, mask_secrets
from ledgerline.llm.tokens import vocabulary_path
from tests.llm.corpora import DOC_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, rows

FAKE_SECRET = "q7ZrX2mVb9TkLw4NcYp8HdJs"
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(vocabulary_path(RANKS))


def reference_secret_scan(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        (
            (kind, *match.span())
            for kind in matches_by_kind
            for match in matches_by_kind[kind]
        ),
        key=lambda span: span[1],
    )
    spans_text = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *map(len, matches_by_kind.values()),
        hashlib.sha256(spans_text.encode()).hexdigest(),
    )


def test_job_pattern_counts_and_digests_match_reference(spark, table, folder_of):
    fragments = [
        "token",
        "API_KEY",
        "Passwd",
        "to\u212aen",
        "\u017fecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "🛴",
        "é",
    ]
    fragments += [
        "abc",
        "abcdef012345",
        FAKE_AWS_ACCESS_KEY,
        FAKE_AWS_ACCESS_KEY[:-1],
        FAKE_SECRET,
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    texts.append(prose(1, 200_000) + " secret=123456")
    result_df = secret_scan(
        spark, folder_of(documents=table(DOC_SCHEMA, *enumerate(texts)))
    )
    assert rows(result_df.drop("spans")) == [
        (doc_id, *reference_secret_scan(text or ""))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "letters", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_strings(scanner, letters):
    rng = random.Random(2)
    alphabet = letters + string.digits
    assert (
        sum(scanner.is_random("".join(rng.choices(alphabet, k=32))) for _ in range(500))
        >= 490
    )


def test_words_digests_and_identifiers_are_not_flagged_as_random(scanner):
    non_secrets = [
        *(
            "internationalization",
            "Donaudampfschifffahrtsgesellschaft",
            "getXmlHttpRequestQzx",
            "MAX_BUF_SZ_X86_64_V2",
        ),
        *(
            "usr/lib/x86_64-linux-gnu/libz",
            "2024-01-31-23-59-59-999",
            "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
        ),
        *(
            hashlib.sha1(b"made up").hexdigest().upper(),
            f"sha384-{FAKE_SECRET}{FAKE_SECRET}=",
            "-" * 80,
        ),
    ]
    assert [
        candidate for candidate in non_secrets if scanner.is_random(candidate)
    ] == []


def count_tokens(word, ranks):
    """Count the tokens in an alphanumeric string using a reference byte-pair encoding (BPE) implementation."""
    total = 0
    for run in re.findall("[A-Za-z]+|[0-9]+", word):
        parts = [char.encode() for char in run]
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        total += len(parts)
    return total


def test_job_random_spans_match_reference_token_counts(spark, table, folder_of):
    lines = map(str.split, Path(vocabulary_path(RANKS)).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    rng = random.Random(3)
    fragments = [
        "inter",
        "national",
        "ization",
        "count",
        "7",
        "Zq",
        "x9",
        "JK",
        "w",
        "Q4v",
    ]
    texts = [
        " 🛴 ".join(
            "9z" + "".join(rng.choices(fragments, k=size % 12)) for size in range(30)
        )
        for _ in range(40)
    ]
    expected = []
    for text in texts:
        candidates = re.finditer("[A-Za-z0-9]{20,}", text)
        matches = (
            match
            for match in candidates
            if len(match[0]) < 2 * count_tokens(match[0], ranks)
        )
        expected.append(
            ",".join(f"random:{match.start()}:{match.end()}" for match in matches)
        )
    result_df = secret_scan(
        spark, folder_of(documents=table(DOC_SCHEMA, *enumerate(texts)))
    )
    assert any(expected) and rows(result_df, "doc_id", "spans") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "place, masked",
    [
        ("req_{}", "[SECRET]"),
        (
            "https://example.org/orders/{}?page=2",
            "https://example.org/orders/[SECRET]?page=2",
        ),
        (
            "/international/documentation/v2/{}/read_me.txt",
            "/international/documentation/v2/[SECRET]/read_me.txt",
        ),
    ],
)
def test_masks_secrets_but_not_identifiers_in_same_context(
    corpus, scanner, place, masked
):
    public_ids = [
        str(uuid.UUID(int=7**45)),
        hashlib.sha1(b"made up").hexdigest().upper(),
        "01HZX3K9QW7RT2M5V8YB4N6CDE",
    ]
    texts = [
        place.format(value)
        for value in (*public_ids, FAKE_SECRET, f"{public_ids[0]}/{FAKE_SECRET}")
    ]
    *id_texts, secret_text, mixed_text = (
        text
        for _, text in rows(
            mask_secrets(corpus(enumerate(texts)), scanner), "doc_id", "text"
        )
    )
    assert (
        (id_texts, secret_text) == (texts[:3], masked)
        and public_ids[0] in mixed_text
        and FAKE_SECRET not in mixed_text
    )


def test_spans_include_random_strings_and_pattern_matches(corpus, scanner):
    docs = [
        (1, f"🛴 {FAKE_SECRET} and token={FAKE_SECRET}"),
        (1, FAKE_AWS_ACCESS_KEY),
        (None, None),
    ]
    expected = [
        (1, [("random", 2, 26), ("assign", 31, 61)]),
        (1, [("access", 0, 20)]),
        (None, []),
    ]
    assert_same_rows(find_secrets(corpus(docs), scanner), expected)
    assert rows(find_secrets(corpus([]), scanner)) == []


def test_masking_only_modifies_secrets(corpus, scanner):
    docs_df = corpus(
        [
            (1, f"é secret: {'0a' * 20}, {FAKE_SECRET}."),
            (2, "no token here"),
            (2, ""),
            (None, None),
        ]
    )
    masked_df = mask_secrets(docs_df, scanner)
    assert masked_df.columns == docs_df.columns
    assert rows(masked_df, "doc_id", "text") == [
        (None, None),
        (1, "é [SECRET], [SECRET]."),
        (2, ""),
        (2, "no token here"),
    ]
