from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.text import exports, models, rules
from tests.support import assert_maps, rows


def test_extracts_consecutive_capitalised_words(table):
    cases = {
        "xAb Cd EF, Zz Yy Xx  Ww; Ab Cd": ["Ab Cd", "Zz Yy Xx"],
        "Ab\nCd Élan": [],
        None: [],
    }
    assert_maps(
        table,
        rules.capitalised_names,
        cases | {"Ab " * 50_000: [("Ab " * 50_000).strip()]},
    )


def test_scores_sentiment_from_lexicon(table):
    texts = ["UP, up_down upper", "up2down", None, "down " * 17 + "up " * 15]
    scored_df = rules.with_lexicon_sentiment(
        table("id int, text string", *enumerate(texts)), "text", ["Up"], ["down"]
    )
    assert [row[2:] for row in rows(scored_df)] == [
        (2, 1, "POSITIVE", Decimal("0.6667")),
        (1, 1, "NEUTRAL", Decimal("0.5")),
        (0, 0, "NEUTRAL", None),
        (15, 17, "NEGATIVE", Decimal("0.5313")),
    ]


def test_export_preserves_arrays_and_limits_rows_per_file(spark, tmp_path):
    posts_df = spark.range(10_001, numPartitions=1).withColumn(
        "entities", F.lit(['A|"B"', ""])
    )
    assert rows(exports.export_posts(posts_df, str(tmp_path))) == rows(posts_df)
    assert len(list(tmp_path.glob("posts-*/*.csv"))) == 2


@pytest.mark.parametrize("overlap", [0, 2])
def test_model_windows_cover_all_tokens_in_long_text(monkeypatch, overlap):
    runtime = pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({str(n): n for n in range(100)}, unk_token="0")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "0 $A 0", special_tokens=[("0", 0)]
    )
    # Stub inference session that returns its input IDs unchanged.
    stub_session = SimpleNamespace(
        get_inputs=lambda: [SimpleNamespace(name="input_ids")],
        run=lambda _, inputs: [inputs["input_ids"]],
    )
    monkeypatch.setattr(runtime, "InferenceSession", lambda *_, **__: stub_session)
    config = b'{"id2label": {"0": "O"}, "max_position_embeddings": 10}'
    model = models.TextModel(
        {
            "model.onnx": b"",
            "tokenizer.json": tokenizer.to_str().encode(),
            "config.json": config,
        }
    )

    windows = list(model.read([None, "7", " ".join(map(str, range(1, 100)))], overlap))
    assert max(len(window) for _, window, _ in windows) == 10
    token_ids_by_text = {
        text_index: set(
            np.concatenate([ids for index, _, ids in windows if index == text_index])
        )
        for text_index, _, _ in windows
    }
    assert token_ids_by_text == {1: {0, 7}, 2: set(range(100))}
