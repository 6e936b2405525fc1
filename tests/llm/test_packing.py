import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelcast.llm import jobs, packing

END = [packing.END_OF_DOCUMENT]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))


def check_places(pieces):
    """Sequences have no gap, fit the capacity and need almost no padding."""
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end and length > 0
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_pieces_hold_every_token_once(spark, small_folder, small_documents, tokenizer):
    pieces = jobs.packed_sequences(spark, small_folder).collect()
    check_places(pieces)
    by_doc = defaultdict(list)
    for r in pieces:
        by_doc[r["doc_id"]].append(r)
    assert set(by_doc) == set(small_documents)
    for doc, own in by_doc.items():
        ids = np.array(tokenizer.encode(small_documents[doc] or "", add_special_tokens=False).ids + END, dtype="<u4")
        own.sort(key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0] + [r["length"] for r in own])[:-1].tolist()
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        for r in own:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())


@pytest.mark.parametrize("text", ["", "It's  a test\t\n of\x0b\x0c Words…  ", "<|endoftext|> a<|startoftext|>b",
                                  "é ́x", "ΑΣ ΟΔΟΣ İı", "x" * 5000, " a　b\x85c\x1cd", "12 3.4!! ' s 's"])
def test_word_by_word_equals_whole_text(tokenizer, text):
    encode = packing.word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids + END


def test_cut_adds_up_and_uses_each_class_once():
    for length in [1, 63, 64, 65, 2047, 2048, 2049, 9000]:
        pieces = packing.cut(length)
        assert sum(pieces) == length and pieces == sorted(pieces, reverse=True)
        assert len({p for p in pieces if p < 2048}) == len([p for p in pieces if p < 2048])


def test_odd_rows_and_empty_table(odd_documents):
    path = jobs.vocabulary_path()
    pieces = packing.pack(odd_documents, path).collect()
    check_places(pieces)
    assert {r["doc_id"] for r in pieces} == {None, *range(10)}
    assert [r["doc_tokens"] for r in pieces if r["doc_id"] in (0, 1, 2, None)] == [1] * 4
    assert packing.pack(odd_documents.where("false"), path).count() == 0
    with pytest.raises(ValueError):
        packing.pack(odd_documents, path, capacity=1000)
