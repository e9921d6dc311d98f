import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_values, documents
from weirhouse.llm.pieces import PieceEncoder, PieceModel, decode_pieces, encode_pieces
from weirhouse.llm.queries import (
    PIECE_MODEL_FILE,
    load_piece_model,
    sentencepiece_round_trip,
)
from weirhouse.sources.tables import create_literal_df, read_table


def load_pretrained_model() -> ModelProto:
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE).read_bytes()
    )


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=load_pretrained_model().SerializeToString()
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def both(request) -> tuple[PieceEncoder, SentencePieceProcessor]:
    """Return the encoder under test and a reference processor for the same model.

    The unigram model reuses the BPE vocabulary with synthetic scores whose sums are exact in float32.
    """
    model = load_pretrained_model()
    rng = random.Random(0)
    if request.param == "unigram":
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        for piece in model.pieces:
            piece.score = -rng.randrange(2_000, 12_000) / 1024
    serialized = model.SerializeToString()
    return PieceEncoder(
        PieceModel.parse(serialized), max_words=200
    ), SentencePieceProcessor(model_proto=serialized)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(max_size=60) | st.text(" \n▁.-theainsé", max_size=60), min_size=1)
)
def test_encode_and_decode_match_sentencepiece(both, texts):
    encoder, processor = both
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts, num_threads=1)
    assert encoder.model.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_edge_case_texts_round_trip(spark, library):
    model = load_piece_model()
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    result = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_TEXTS), model), model
    )
    assert collect_ordered_values(result, "ids") == library.encode(texts)
    assert collect_ordered_values(result, "decoded") == texts


def test_only_whitespace_marker_fails_round_trip(spark):
    encoded_df = encode_pieces(
        documents(spark, [None, " a\nb ", "a▁b"]), load_piece_model()
    )
    assert collect_ordered_values(encoded_df, "round_trip") == [True, True, False]


def test_decodes_edge_case_token_ids(spark):
    id_lists = [None, [], [1, 272, 2], [272, None, 99_999], [258]]
    df = create_literal_df(spark, enumerate(id_lists), "doc_id long, ids array<int>")
    assert collect_ordered_values(decode_pieces(df, load_piece_model()), "decoded") == [
        "",
        "",
        "the",
        "the ⁇  ⁇ ",
        "�",
    ]


def test_rejects_model_that_normalizes_input():
    model = load_pretrained_model()
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="rewrites its input"):
        PieceModel.parse(model.SerializeToString())


def test_document_token_ids_match_sentencepiece(spark, data_dirs, library):
    result = (
        sentencepiece_round_trip(spark, data_dirs["medium"]).toArrow().sort_by("doc_id")
    )
    texts = collect_ordered_values(
        read_table(spark, data_dirs["medium"], "documents"), "text"
    )
    assert result["ids"].to_pylist() == library.encode(texts)
    assert all(result["round_trip"].to_pylist())
