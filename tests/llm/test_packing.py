from __future__ import annotations

import struct
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import edge_case_rows, generate_text, table
from tests.test_scale import get_query_plan
from tillhouse.llm import texts
from tillhouse.llm.packing import assemble_sequences, pack_documents, tokenizer_file
from tillhouse.llm.recipe import TOKENIZER
from tillhouse.llm.tokens import text_encoder

EOS_TOKEN_ID = 2
EDGE_CASE_FRAGMENTS = [
    *"aZéÉßİǰΣ'.,!?1 \t\n\x1c\x85 ́̌क़語🙂",
    "'s",
    "'LL",
    "The",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text()
    return text_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER)))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def unpack_token_ids(data: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", data)]


def group_contiguous_pieces(pieces, key_column: str, offset_column: str) -> dict:
    """Group pieces by document or sequence, asserting that they are non-empty and contiguous within each group."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert (
            piece[offset_column]
            == sum(previous.length for previous in groups[piece[key_column]])
            and piece.length > 0
        )
        groups[piece[key_column]].append(piece)
    return groups


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    batch=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, batch):
    encode, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
    assert encode(pa.array(batch, pa.large_string())).to_pylist() == expected


def test_full_word_cache_does_not_change_token_ids(monkeypatch, ids_of):
    monkeypatch.setattr(texts, "MEMO_BYTES", 200)
    encode = text_encoder(tokenizer_file(TOKENIZER).read_text())
    for text in (generate_text(1), generate_text(2, lang="de"), generate_text(3)):
        assert encode(pa.array([text], pa.large_string())).to_pylist() == [
            ids_of(text)[:-1]
        ]


@pytest.mark.parametrize("max_padding", [0.05, 1.0])
def test_harmonic_packing_includes_each_token_exactly_once(spark, ids_of, max_padding):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id * 37 % 300)) for doc_id in range(900)
    ]
    capacity = 256
    packed_df = pack_documents(
        table(spark, rows),
        tokenizer_file(TOKENIZER),
        EOS_TOKEN_ID,
        capacity,
        max_padding,
    )
    pieces = packed_df.collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    assert {
        doc_id: unpack_token_ids(b"".join(piece.ids for piece in doc_pieces))
        for doc_id, doc_pieces in pieces_by_doc.items()
    } == {doc_id: ids_of(text) for doc_id, text in rows}

    sequence_lengths = sorted(
        sum(piece.length for piece in sequence) for sequence in sequences
    )
    is_harmonic = [
        all(capacity // piece.length == len(sequence) for piece in sequence)
        for sequence in sequences
    ]
    assert sequence_lengths[-1] <= capacity and sum(is_harmonic) > 0.85 * len(
        is_harmonic
    )
    assert sequence_lengths[3] >= (1 - max_padding) * capacity
    assert max_padding < 1 or all(piece.start % capacity == 0 for piece in pieces)
    assert "Exchange" not in get_query_plan(packed_df)


def test_edge_case_rows_are_packed_and_padded(spark, ids_of):
    packed_df = pack_documents(
        table(spark, edge_case_rows()), tokenizer_file(TOKENIZER), EOS_TOKEN_ID
    )
    actual_ids = []
    for sequence in assemble_sequences(packed_df, pad_id=70_000).collect():
        ids = unpack_token_ids(sequence.ids)
        unpadded_length = sum(sequence.lengths)
        assert ids[unpadded_length:] == [70_000] * (4096 - unpadded_length)
        actual_ids += ids[:unpadded_length]
    assert sorted(actual_ids) == sorted(
        token_id for _, text in edge_case_rows() for token_id in ids_of(text)
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        table(spark, []), tokenizer_file(TOKENIZER), EOS_TOKEN_ID
    ).isEmpty()
