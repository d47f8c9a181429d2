"""Run inference on a text column with a pretrained model.

A model is a folder with ``model.onnx``, ``tokenizer.json`` and ``config.json``, the usual export layout for
transformer models. Executors need the ``onnxruntime`` and ``tokenizers`` packages. Text that exceeds the model's
maximum sequence length is split into windows rather than truncated.
"""

import json
from collections.abc import Collection, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import files

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")
# ONNX's single-file size limit, which also caps the broadcast size.
MAX_MODEL_BYTES = 2**31 - 1
DEFAULT_WINDOW_TOKENS = 512
WINDOWS_PER_CALL = 32


class TextModel:
    """A tokenizer and ONNX inference session loaded in a worker process."""

    def __init__(self, content: Mapping[str, bytes]):
        import onnxruntime
        import tokenizers

        config = json.loads(content["config.json"])
        self.labels = [
            config["id2label"][str(label_id)]
            for label_id in range(len(config["id2label"]))
        ]
        self.window = min(
            config.get("max_position_embeddings", DEFAULT_WINDOW_TOKENS),
            DEFAULT_WINDOW_TOKENS,
        )
        self.padding_id = config.get("pad_token_id") or 0
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content["tokenizer.json"])
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(
            content["model.onnx"], options, providers=["CPUExecutionProvider"]
        )

    @classmethod
    def started(cls, model: Broadcast) -> "TextModel":
        """Lazily initialise the model and cache it in the broadcast value, which a worker process reuses across tasks."""
        if "started" not in model.value:
            model.value["started"] = cls(model.value)
        return model.value["started"]

    def read(
        self, texts: list[str | None], overlap: int
    ) -> Iterator[tuple[int, object, np.ndarray]]:
        """Run inference and yield ``(text index, window encoding, logits)`` for each window of each text."""
        windows = []
        for index, text in enumerate(texts):
            tokens = self.tokenizer.encode(text or "", add_special_tokens=False)
            if len(tokens):
                tokens.truncate(
                    self.window - self.tokenizer.num_special_tokens_to_add(False),
                    stride=overlap,
                )
                encoding = self.tokenizer.post_process(tokens)
                windows += [
                    (index, window) for window in (encoding, *encoding.overflowing)
                ]
        # Batch windows of similar length together to minimise padding.
        windows.sort(key=lambda entry: len(entry[1]))
        for start in range(0, len(windows), WINDOWS_PER_CALL):
            batch = windows[start : start + WINDOWS_PER_CALL]
            lengths = np.array([len(window) for _, window in batch])
            mask = np.arange(lengths.max()) < lengths[:, None]
            input_ids = np.full(mask.shape, self.padding_id, np.int64)
            input_ids[mask] = np.concatenate([window.ids for _, window in batch])
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(input_ids),
            }
            outputs = self.session.run(
                None,
                {item.name: inputs[item.name] for item in self.session.get_inputs()},
            )[0]
            yield from (
                (index, window, logits)
                for (index, window), logits in zip(batch, outputs)
            )


def load_model(spark: SparkSession, folder: str) -> Broadcast:
    """Read the model files from a folder and broadcast them to the executors."""
    if (
        sum(files.size_in_bytes(spark, f"{folder}/{name}") for name in MODEL_FILES)
        > MAX_MODEL_BYTES
    ):
        raise ValueError(
            f"the model in {folder} is larger than {MAX_MODEL_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(
        {name: files.read_bytes(spark, f"{folder}/{name}") for name in MODEL_FILES}
    )


def classify(text: Column, model: Broadcast) -> Column:
    """Return the predicted ``label`` and its probability as ``score``, or null for text with no tokens.

    For long text, probabilities are averaged across windows, weighted by window length.
    """

    @F.arrow_udf("struct<label: string, score: double>")
    def classify_texts(texts: pa.Array) -> pa.Array:
        classifier = TextModel.started(model)
        labels = np.array(classifier.labels)
        weighted_probs = np.zeros((len(texts), len(labels)))
        for index, window, logits in classifier.read(texts.to_pylist(), overlap=0):
            exp_logits = np.exp(logits.astype(float) - logits.max())
            weighted_probs[index] += exp_logits / exp_logits.sum() * len(window)
        totals = weighted_probs.sum(axis=1)
        columns = [
            pa.array(labels[weighted_probs.argmax(axis=1)]),
            pa.array(weighted_probs.max(axis=1) / np.maximum(totals, 1)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["label", "score"], mask=pa.array(totals == 0)
        )

    return classify_texts(text)


def extract_named_entities(
    text: Column, model: Broadcast, entity_types: Collection[str] = ("ORG",)
) -> Column:
    """Return the sorted, distinct entities of the given types, using a token classifier with ``B-``/``I-`` labels."""

    @F.arrow_udf("array<string>")
    def find_entities(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        tagger = TextModel.started(model)
        token_tags = _tag_tokens(tagger, texts)
        entities = [
            [text[start:end] for start, end in _spans(tags, entity_types)]
            for text, tags in zip(texts, token_tags)
        ]
        return pa.array(entities, pa.list_(pa.string()))

    return F.sort_array(F.array_distinct(find_entities(text)))


def _tag_tokens(tagger: TextModel, texts: list[str | None]) -> list[dict]:
    """Label each token, returning one ``{(start, end): (context size, word ID, label)}`` mapping per text.

    Windows overlap, and a token takes its label from the window in which it has the most context on both sides.
    """
    token_tags = [{} for _ in texts]
    for index, window, logits in tagger.read(texts, overlap=tagger.window // 4):
        tokens = zip(window.word_ids, window.offsets, logits.argmax(-1).tolist())
        for position, (word_id, span, label_id) in enumerate(tokens):
            if word_id is not None:
                candidate = (
                    min(position, len(window) - 1 - position),
                    word_id,
                    tagger.labels[label_id],
                )
                token_tags[index][span] = max(
                    candidate, token_tags[index].get(span, candidate)
                )
    return token_tags


def _spans(token_tags: dict, entity_types: Collection[str]) -> list[list[int]]:
    """Merge labelled tokens into entity spans. A word split into subword tokens takes the label of its first token."""
    spans = []
    current_type = None
    previous_word_id = None
    for (start, end), (_, word_id, label) in sorted(token_tags.items()):
        if word_id != previous_word_id:
            entity_type = label.removeprefix("B-").removeprefix("I-")
            if entity_type in entity_types and (
                entity_type != current_type or label.startswith("B-")
            ):
                spans.append([start, end])
            current_type = entity_type
            previous_word_id = word_id
        if current_type in entity_types:
            spans[-1][1] = end
    return spans
