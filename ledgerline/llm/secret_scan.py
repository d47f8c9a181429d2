"""Secret detection and masking.

Three regex patterns match well-known secret formats. Other secrets are detected by token efficiency: a vocabulary
trained on real text encodes words and identifiers as long tokens, but needs one token per one or two characters of a
random string. Each text is scanned independently, so no shuffle is required.
"""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.corpus import PortableBroadcast
from ledgerline.llm.tokens import read_vocabulary

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Random-looking but non-secret substrings: hex or algorithm-prefixed digests, UUIDs and ULIDs.
NON_SECRET_PATTERNS = (
    r"(?:0x)?(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})",
    r"(?i:md5|sha1|sha224|sha256|sha384|sha512)[-_].*",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"0[0-9A-HJKMNP-TV-Z]{25}",
)
# Numbers and multi-word identifiers, which are ignored only on a full match.
IDENTIFIER_PATTERNS = (
    r"[0-9+/_-]+",
    r"[-_/]*(?:(?:[A-Z]?[a-z]{1,16}|[A-Z]{1,16})[0-9]{0,4}[-_/]+|[0-9]+[-_/]+)+(?:[A-Z]?[a-z]{0,16}|[A-Z]{1,16})[0-9]*",
    r"[a-z]{0,16}(?:[A-Z][a-z]{2,16}[0-9]{0,4})+",
)
# An ordinary path segment that is not part of an adjacent key.
PLAIN_PATH_SEGMENT = r"(?:[a-z]{1,16}[-_])*[a-z]{0,16}[0-9]{0,4}"
# Pre-tokenization pattern expected by the BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of a run of letters, so long strings are tokenized in chunks.
CHARS_PER_COUNT = 512

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A range of code points in a text, with an exclusive end."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Detects secrets by regex pattern and by token efficiency.

    A run of at least ``min_chars`` key characters is classified as random if its average token length is too low.
    ``ranks_path`` is a ``.tiktoken`` file. Random single-case letters merge more readily than mixed strings and score
    close to rare words, so they use a separate threshold, ``max_for_letters``.
    """

    def __init__(
        self,
        ranks_path: str,
        min_chars: int = 20,
        max_chars_per_token: float = 2.0,
        max_for_letters: float = 1.75,
    ):
        lines = map(bytes.split, read_vocabulary(ranks_path).splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.vocabulary = tiktoken.Encoding(
            "scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.min_chars = min_chars
        self.max_chars_per_token = max_chars_per_token
        self.max_for_letters = max_for_letters
        patterns = PATTERNS | {RANDOM: rf"[A-Za-z0-9+/_-]{{{min_chars},}}={{0,2}}"}
        self.patterns = {
            kind: re.compile(pattern, re.ASCII) for kind, pattern in patterns.items()
        }
        self.public = re.compile(
            f"(?<![A-Za-z0-9])(?:{'|'.join(NON_SECRET_PATTERNS)})(?![A-Za-z0-9])",
            re.ASCII,
        )
        self.name = re.compile("|".join(IDENTIFIER_PATTERNS))
        self.plain_step = re.compile(PLAIN_PATH_SEGMENT)

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans of each text, sorted by start and then in ``KINDS`` order."""
        spans = [[] for _ in range(len(texts))]
        for kind, pattern in self.patterns.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern.pattern)
            ).to_pylist():
                spans[row] += self._spans(kind, texts[row].as_py(), tuple(spans[row]))
        return [sorted(row_spans, key=lambda span: span.start) for row_spans in spans]

    def is_random(self, candidate: str) -> bool:
        """Return whether a run of key characters contains a random string."""
        return any(self._random_parts(candidate))

    def _random_parts(self, candidate: str) -> Iterator[tuple[int, int]]:
        """Split on digests, UUIDs and ULIDs, then yield the bounds of each remaining part that looks random."""
        bounds = [
            0,
            *(pos for match in self.public.finditer(candidate) for pos in match.span()),
            len(candidate),
        ]
        for start, end in zip(bounds[::2], bounds[1::2]):
            part = candidate[start:end]
            if len(part.rstrip("=")) >= self.min_chars and not self.name.fullmatch(
                part
            ):
                start, end = self._without_plain_steps(candidate, start, end)
                if not self.name.fullmatch(
                    candidate, start, end
                ) and self._has_short_tokens(candidate[start:end]):
                    yield start, end

    def _without_plain_steps(
        self, candidate: str, start: int, end: int
    ) -> tuple[int, int]:
        """Trim plain path segments around a key, since they would inflate its average token length.

        The bounds are unchanged if fewer than ``min_chars`` characters would remain.
        """
        segments = re.compile("[^/]+").finditer(candidate, start, end)
        spans = [
            segment.span()
            for segment in segments
            if not self.plain_step.fullmatch(segment[0])
        ]
        return (
            (spans[0][0], spans[-1][1])
            if spans and spans[-1][1] - spans[0][0] >= self.min_chars
            else (start, end)
        )

    def _has_short_tokens(self, candidate: str) -> bool:
        chunks = (
            candidate[start : start + CHARS_PER_COUNT]
            for start in range(0, len(candidate), CHARS_PER_COUNT)
        )
        n_tokens = sum(len(self.vocabulary.encode_ordinary(chunk)) for chunk in chunks)
        is_word = candidate.isalpha() and (
            candidate.isupper() or candidate[1:].islower()
        )
        return len(candidate) < n_tokens * (
            self.max_for_letters if is_word else self.max_chars_per_token
        )

    def _spans(
        self, kind: str, text: str, known_spans: tuple[Span, ...]
    ) -> Iterator[Span]:
        matches = self.patterns[kind].finditer(text)
        if kind == "assign":
            matches = (
                match for match in matches if len(match[1]) >= MIN_ASSIGNED_CHARS
            )
        if kind != RANDOM:
            return (Span(kind, *match.span()) for match in matches)
        covered = bytearray(len(text))
        for _, start, end in known_spans:
            covered[start:end] = b"\1" * (end - start)
        parts = (
            (match.start(), *part)
            for match in matches
            for part in self._random_parts(match[0])
        )
        spans = (
            Span(kind, offset + start, offset + end) for offset, start, end in parts
        )
        return (span for span in spans if 0 in covered[span.start : span.end])


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` of the full text for every row, including duplicates and null ids.

    Matches of the same kind do not overlap; an ``assign`` span runs from the name to the end of the value. A random
    string is reported unless pattern matches already cover it. Null or empty text has no spans, other columns are
    ignored, and empty input returns no rows.
    """
    scanner_bc = PortableBroadcast(docs.sparkSession, scanner)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan_for_secrets(texts: pa.Array) -> pa.Array:
        return pa.array(scanner_bc.value.scan(texts), SPANS_TYPE)

    return docs.select(
        "doc_id", scan_for_secrets(F.make_valid_utf8("text")).alias("spans")
    )


def mask_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each group of overlapping secret spans in ``text`` with ``mask``.

    All columns and rows are preserved, including duplicates. Null text and text without secrets are unchanged.
    """
    scanner_bc = PortableBroadcast(docs.sparkSession, scanner)

    @F.arrow_udf("string")
    def mask_or_null(texts: pa.Array) -> pa.Array:
        rows = zip(texts, scanner_bc.value.scan(texts))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in rows
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", F.coalesce(mask_or_null(F.make_valid_utf8("text")), "text")
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
