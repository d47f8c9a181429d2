import random
import zlib
from itertools import accumulate, groupby, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgerline.llm import queries, token_files, tokens
from ledgerline.llm.arrays import Texts
from ledgerline.llm.packing import (
    assemble_sequences,
    hilbert_keys,
    pack_documents,
    project,
)
from ledgerline.llm.token_files import read_token_files, write_token_files
from ledgerline.llm.tokens import Encoder, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, assign_ids, prose
from tests.support import rows, read_stored_rows


def encoded(path, texts, end_id):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def make_edge_case_docs():
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 7 * seed) for seed in range(30)),
        prose(1, 40_000),
    ]
    return [
        *assign_ids(texts),
        (None, "no id"),
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (1, "again"),
    ]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_on_full_text(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 3000)
    monkeypatch.setattr(tokens, "SLOTS", 128)
    path = vocabulary_path(name)
    encoder = Encoder(path, 2)
    assert encoder.by_word == by_word
    # Characters that normalisation composes, decomposes, reorders or treats as whitespace.
    edge_cases = [
        *"eEjJİẞ.,!' \n\u0301\u0323\u030c\u0344\u1100\u1161\u11a8\u212b\u0958\u2000\u0085\x1c7"
    ]
    edge_cases += ["'s", "<|endoftext|>"]
    for seed in range(8):
        rng = random.Random(seed)
        texts = [text or "" for text in EDGE_CASE_TEXTS] + [
            prose(seed, 200),
            "".join(rng.choices(edge_cases, k=20_000)),
            "",
        ]
        assert tokens.to_uint32_binary(
            encoder.encode(pa.array(texts))
        ).to_pylist() == encoded(path, texts, 2)


@pytest.mark.parametrize("dimensions, bits", [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_job_matches_reference_hilbert_sort(spark, data_dir, word_tokenizer):
    docs = read_stored_rows(data_dir, "documents")
    id_count = Encoder(word_tokenizer, 2).id_count
    keyed_docs = []
    for doc, token_bytes in zip(
        docs, encoded(word_tokenizer, [doc["text"] for doc in docs], 2)
    ):
        ids = np.frombuffer(token_bytes, "<u4")
        (key,) = hilbert_keys(
            project(Texts(ids, np.array([0, len(ids)])), id_count), 15
        )
        keyed_docs.append((key, doc["doc_id"], ids))
    expected, position = [], 0
    for _, doc_id, ids in sorted(keyed_docs):
        start = 0
        while start < len(ids):
            chunk = ids[start : start + 4096 - position % 4096]
            expected.append(
                (
                    doc_id,
                    start,
                    len(chunk),
                    zlib.crc32(chunk),
                    len(ids),
                    *divmod(position, 4096),
                )
            )
            start = start + len(chunk)
            position = position + len(chunk)
    assert rows(queries.curve_packing(spark, data_dir)) == sorted(expected)


def test_chunks_reconstruct_documents_and_fill_sequences(
    corpus, nothing_broadcast, word_tokenizer
):
    docs = make_edge_case_docs()
    packed_df = pack_documents(corpus(docs), word_tokenizer, 2, length=100)
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    assert [
        100 * chunk.sequence_id + chunk.offset + chunk.length for chunk in chunks
    ] == list(accumulate(chunk.length for chunk in chunks))
    reconstructed = []
    for chunk in chunks:
        prefix = reconstructed.pop()[2] if chunk.start else b""
        assert (len(prefix), len(chunk.ids)) == (4 * chunk.start, 4 * chunk.length)
        assert 0 < chunk.length <= 100 - chunk.offset
        reconstructed.append((chunk.doc_id, chunk.doc_tokens, prefix + chunk.ids))
    ids = encoded(word_tokenizer, [text for _, text in docs], 2)
    expected = [
        (doc_id, len(token_bytes) // 4, token_bytes)
        for (doc_id, _), token_bytes in zip(docs, ids)
    ]
    assert sorted(reconstructed, key=repr) == sorted(expected, key=repr)

    stream = b"".join(chunk.ids for chunk in chunks)
    sequences = [
        ids
        for _, ids in rows(
            assemble_sequences(packed_df, 100, pad_id=7), "sequence_id", "ids"
        )
    ]
    assert b"".join(sequences) == stream + (-len(stream) // 4 % 100) * b"\7\0\0\0"
    assert rows(
        pack_documents(corpus(docs[::-1]).coalesce(1), word_tokenizer, 2, length=100)
    ) == rows(packed_df)


def test_packing_groups_documents_by_topic(corpus, word_tokenizer):
    topics = [
        prose(1, 300, 40),
        "cat dog bird fish horse cow " * 50,
        "1 2 3 4 5 6 7 8 9 " * 30,
        "der die das " * 90,
    ]
    docs = [
        (doc_id, f"{topics[doc_id % 4]} {prose(doc_id, 3)}") for doc_id in range(200)
    ]
    order = rows(
        pack_documents(corpus(docs), word_tokenizer, 2).filter("start = 0"),
        "sequence_id",
        "offset",
        "doc_id",
    )
    assert len(list(groupby(doc_id % 4 for *_, doc_id in order))) < 40


@pytest.mark.parametrize("end_id, dtype", [(1, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_ids_in_order(
    spark, corpus, many_partitions, tmp_path, word_tokenizer, end_id, dtype
):
    docs = sorted(
        make_edge_case_docs(), key=lambda doc: zlib.crc32((doc[1] or "").encode())
    )
    docs.sort(key=lambda doc: (doc[0] is not None, doc[0] or 0))
    ids = encoded(word_tokenizer, [text for _, text in docs], end_id)
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        corpus(docs), str(output_dir), word_tokenizer, end_id, shard_tokens=1000
    )
    shards = [
        np.memmap(output_dir / f"{shard}.tokens", dtype, "r")
        for _, shard in rows(manifest_df, "base", "shard")
    ]
    assert len(shards) > 8 and np.concatenate(shards).astype(
        "<u4"
    ).tobytes() == b"".join(ids)

    starts = accumulate((len(token_bytes) // 4 for token_bytes in ids), initial=0)
    expected = [
        (start, doc_id, len(token_bytes) // 4, token_bytes)
        for start, (doc_id, _), token_bytes in zip(starts, docs, ids)
    ]
    assert (
        rows(
            read_token_files(spark, str(output_dir)),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
        == expected
    )


def test_ignores_files_from_failed_task_attempts(
    spark, corpus, tmp_path, word_tokenizer, monkeypatch
):
    original_write = token_files._write_shard

    def fail_first_attempt_after_write(*args):
        sizes = original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")
        return sizes

    monkeypatch.setattr(token_files, "_write_shard", fail_first_attempt_after_write)
    manifest_df = write_token_files(
        corpus([(2, "b"), (1, "a a")]), str(tmp_path), word_tokenizer, 1
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 2 * manifest_df.count()
    assert rows(read_token_files(spark, str(tmp_path)).drop("ids")) == [
        (1, 0, 3),
        (2, 3, 2),
    ]


def test_rejects_overwrites_and_truncated_token_files(
    spark, corpus, tmp_path, word_tokenizer
):
    write_token_files(corpus([(1, "some words")]), str(tmp_path), word_tokenizer, 1)
    with pytest.raises(FileExistsError):
        write_token_files(corpus([]), str(tmp_path), word_tokenizer, 1)
    # Simulate a truncated token file.
    next(tmp_path.glob("*.tokens")).write_bytes(b"\1\0")
    with pytest.raises(PythonException, match="size"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_tokens(spark, corpus, tmp_path, word_tokenizer):
    assert rows(pack_documents(corpus([]), word_tokenizer, 2)) == []
    assert rows(write_token_files(corpus([]), str(tmp_path), word_tokenizer, 1)) == []
    assert rows(read_token_files(spark, str(tmp_path))) == []


def test_jobs_return_token_id_checksums(spark, data_dir, word_tokenizer):
    texts = dict(
        sorted(
            (doc["doc_id"], doc["text"])
            for doc in read_stored_rows(data_dir, "documents")
        )
    )
    checksums = map(zlib.crc32, encoded(word_tokenizer, texts.values(), 1))
    assert rows(queries.token_files(spark, data_dir), "doc_id", "ids_crc32") == list(
        zip(texts, checksums)
    )
    ids = dict(zip(texts, encoded(word_tokenizer, texts.values(), 2)))
    for chunk in queries.curve_packing(spark, data_dir).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][4 * chunk.start :][: 4 * chunk.length]
        )
