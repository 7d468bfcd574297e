"""Encoding, token files and packing against the tokenizers library."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import bpe, jobs, packing, token_files

END, PADDING = 2, 60000


@pytest.fixture(scope="module")
def expected(documents, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in documents.collect()}


@pytest.mark.parametrize("encoder", [bpe.MergeEncoder, bpe.LibraryEncoder])
def test_random_texts_encode_as_the_library_does(tokenizer, encoder):
    pick = random.Random(3)
    parts = ["'", " ", "  ", "\n", "s", "ll", "re", "d", "x", "é", "1", "½", "_", ".", "<|endoftext|>", "<|", "　", "\xa0", "漢", "😀"]
    texts = [None, *("".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(3000))]
    ids, counts = encoder(tokenizer).encode(texts)
    library = Tokenizer.from_file(tokenizer)
    for text, got in zip(texts, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert got.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_round_trips(documents, tokenizer, expected):
    rows = bpe.round_trips(documents, tokenizer).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert {r.doc_id: r.decoded for r in rows} == texts
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == expected


def test_token_files_return_every_document(spark, documents, tokenizer, expected, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, tokenizer, END)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, [*expected[row.doc_id], END])
        start += len(expected[row.doc_id]) + 1
    (one,) = token_files.read_token_files(spark, path, key=6).collect()
    assert np.frombuffer(one.ids, "<u4").tolist() == [*expected[6], END]


def test_token_files_keep_documents_with_one_id(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_DOCUMENTS", 1)
    table = spark.createDataFrame([(5, "a b"), (5, "a b"), (5, "c"), (6, None)], "doc_id bigint, text string")
    token_files.write_token_files(table, str(tmp_path / "same"), tokenizer, END)
    rows = token_files.id_checksums(token_files.read_token_files(spark, str(tmp_path / "same"))).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(5, 2), (5, 3), (5, 3), (6, 1)]
    spans = sorted((r.start, r.start + r.n_tokens) for r in rows)
    assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])]


def test_token_files_of_no_documents(spark, documents, tokenizer, tmp_path):
    token_files.write_token_files(documents.limit(0), str(tmp_path / "none"), tokenizer, END)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_id_once(documents, tokenizer, expected):
    sequences = packing.pack(packing.document_pieces(documents, tokenizer, END, 64), 64, documents.count(), PADDING).cache()
    packed = {}
    for r in sequences.collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == 64 and set(ids[r.n_tokens:].tolist()) <= {PADDING}
        packed[r.sequence_id] = ids[:r.n_tokens]
    assert len(packed) == sequences.count()
    total = 0
    for r in packing.placements(sequences).collect():
        piece = packed[r.sequence_id][r.offset:r.offset + r.length]
        assert piece.tolist() == [*expected[r.doc_id], END][r.start:r.start + r.length]
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32
        total += r.length
    assert total == sum(len(i) + 1 for i in expected.values()) == sum(map(len, packed.values()))
    assert max(map(len, packed.values())) <= 64


def test_pipeline_ends_with_the_token_ids(spark, documents, expected):
    rows = corpus_pipeline.pack_sequences(spark, documents, "").collect()
    ids = [i for r in rows for i in np.frombuffer(r.ids, "<u4")[:r.n_tokens].tolist()]
    assert sorted(ids) == sorted(i for text in expected.values() for i in [*text, jobs.PACKED_END_ID])
    assert {len(r.ids) for r in rows} == {4 * jobs.SEQUENCE_TOKENS}


def test_first_fit_decreasing():
    bins, offsets = packing.first_fit_decreasing(np.array([6, 5, 5, 4, 2, 2]), 10)
    assert bins.tolist() == [0, 1, 1, 0, 2, 2] and offsets.tolist() == [0, 0, 5, 6, 0, 2]
