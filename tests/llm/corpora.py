"""Small synthetic corpora and plain Python reference helpers for checking results."""

import random
import re
import string

DOC_SCHEMA = "doc_id long, text string"
# Synthetic edge cases for word, line and character boundaries.
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n\n",
        "\t\r\x0b\x0c",
        "\x00",
        "one",
        "ONE",
        "one two",
        "one  two\n",
        "a\u00a0b c\u2003d \x1ce",
    ),
    *(
        "車両 🛴 車両 🛴",
        "cafe\u0301 café CAFÉ \u0301",
        "İ K ſ ΣΑΣ",
        "<|endoftext|> it's",
        "x" * 3000,
        "ab " * 400,
    ),
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        _make_word(int(vocabulary * rng.random() ** 2)) for _ in range(n_words)
    )


def perturb_words(text: str, seed: int, n_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return " ".join(tokens)


def assign_ids(texts) -> list[tuple[int, str | None]]:
    """Pair texts with shuffled IDs, including negative values and values wider than 32 bits."""
    ids = [(i - 3) * 5_000_000_011 for i in range(len(texts))]
    random.Random(1).shuffle(ids)
    return list(zip(ids, texts))


def _make_word(word_id: int) -> str:
    syllables = (
        "ta",
        "ren",
        "mo",
        "é",
        "lus",
        "ki",
        "ber",
        "on",
        "sha",
        "di",
        "ß",
        "ul",
    )
    return syllables[word_id % 12] + (
        _make_word(word_id // 12) if word_id >= 12 else ""
    )
