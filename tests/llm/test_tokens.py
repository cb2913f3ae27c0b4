import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from roadpulse.llm import piece_models
from roadpulse.llm.piece_models import PieceModel
from roadpulse.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from roadpulse.llm.tables import PIECE_MODEL, WORD_TOKENIZER, load, tokenizer_file
from roadpulse.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0́ ▁'.1aÉΣİ",
    "   ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "ab",
]
FRAGMENTS += ["<m>", "<m>x", "½!", *"ﬁＡ¨ｶﾞ\u0323\u1100\u1161\u11a8\u200d\ufe0f"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def counter(request):
    return TokenCounter.from_file(tokenizer_file(request.param))


@HYPOTHESIS_SETTINGS
@given(TEXT_STRATEGY)
def test_token_counts_match_tokenizers_library_on_arbitrary_text(counter, text):
    assert counter.counting_function()(text) == len(
        counter.tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_token_counts_match_tokenizers_library_on_documents(spark, sample_dir, counter):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row.text for row in load(spark, sample_dir, "documents").collect()),
    ]
    non_null_texts = [text or "" for text in texts]
    encodings = counter.tokenizer.encode_batch(non_null_texts, add_special_tokens=False)
    expected = [
        (n, len(text.encode()), len(encoding.ids))
        for n, (text, encoding) in enumerate(zip(non_null_texts, encodings))
    ]
    assert_same_rows(
        count_tokens(with_conflicting_columns(documents(spark, texts)), counter),
        expected,
    )


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tiny.json"))
    counter = TokenCounter.from_file(str(tmp_path / "tiny.json"))
    assert counter.whole_tokens == {"a", "b", "c", "ab", "bc"}
    assert counter.counting_function()("abc ab") == 3


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def build_model_file(
    model_type: int,
    byte_fallback: bool,
    trim_whitespace: bool,
    normal_pieces: list[str],
    rule_name=None,
    user_symbols=(),
) -> bytes:
    """A tiny model, made up for the test, with the library's character map called `rules`."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2]) + encode_varint(len(payload)) + payload

    pieces = [
        ("<unk>", 0, piece_models.UNKNOWN),
        ("<s>", 0, piece_models.CONTROL),
        ("</s>", 0, piece_models.CONTROL),
    ]
    pieces += [(text, 0, piece_models.USER_DEFINED) for text in user_symbols]
    pieces += [
        (f"<0x{byte:02X}>", 0, piece_models.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -((rank + 2) ** 0.5), piece_models.NORMAL)
        for rank, text in enumerate(normal_pieces)
    ]
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    normalizer_spec = bytes([0x20, trim_whitespace])
    if rule_name:
        normalizer_spec = (
            SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
            + normalizer_spec
        )
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


_PIECES = ["ab", "▁a", "th", "the", "▁the", "he", "'s", *"▁abthes'.<>0x41"]
_SYNTHETIC_MODELS = {
    "unigram": (piece_models.UNIGRAM, False, True, _PIECES),
    "unigram with bytes": (piece_models.UNIGRAM, True, False, _PIECES),
    "pairs across words": (piece_models.BPE, False, False, ["e▁", *_PIECES]),
    "character map": (piece_models.UNIGRAM, True, True, _PIECES, "nmt_nfkc"),
    "case folding, spaces kept": (
        piece_models.BPE,
        True,
        False,
        _PIECES,
        "nmt_nfkc_cf",
    ),
    "unigram with symbols": (
        piece_models.UNIGRAM,
        True,
        True,
        _PIECES,
        "nfkc",
        ["<m>", "<m>x", "½!"],
    ),
    "pairs with symbols": (
        piece_models.BPE,
        True,
        False,
        _PIECES,
        None,
        ["<m>", "<m>x", "▁▁", "\n", "ba"],
    ),
}


@pytest.fixture(scope="module", params=[PIECE_MODEL, *_SYNTHETIC_MODELS])
def any_codec(request, codec):
    if request.param == PIECE_MODEL:
        return codec
    return PieceCodec(
        PieceModel.parse(build_model_file(*_SYNTHETIC_MODELS[request.param]))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=3))
def test_codec_matches_sentencepiece_on_arbitrary_text(any_codec, texts):
    ids = any_codec.encode(texts)
    assert ids.to_pylist() == list(map(any_codec.original.encode, texts))
    assert any_codec.decode(ids) == list(
        map(any_codec.original.decode, ids.to_pylist())
    )


@pytest.mark.parametrize("rules", ["nfkc", "nmt_nfkc_cf"])
def test_all_normalization_rules_match_sentencepiece(rules):
    text = "".join(
        source for source, _ in SentencePieceNormalizer(rule_name=rules).decompile()
    )
    model_proto = build_model_file(piece_models.BPE, True, False, _PIECES, rules)
    normalized = PieceModel.parse(model_proto).replacer().apply(text)
    assert normalized != text
    assert f" {normalized}".replace(" ", "▁") == SentencePieceProcessor(
        model_proto=model_proto
    ).normalize(text)


def test_tie_breaking_on_repeated_spaces_matches_sentencepiece(codec):
    texts = [
        " " * length + suffix for length in range(70) for suffix in ("", "the", "\n")
    ]
    assert all(codec.agrees(texts, codec.encode(texts)))


def test_parity_check_detects_incorrect_ids(codec):
    assert codec.agrees(["a"], pa.array([[5]])) == [False]


def test_document_encoding_matches_sentencepiece_and_round_trips(
    spark, sample_dir, codec
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row.text for row in load(spark, sample_dir, "documents").collect()),
    ]
    non_null_texts = [text or "" for text in texts]
    expected_ids = SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    ).encode(non_null_texts)
    encoded_df = encode_pieces(with_conflicting_columns(documents(spark, texts)), codec)
    assert sorted(map(tuple, encoded_df.collect())) == [
        (n, ids, len(ids), True, True) for n, ids in enumerate(expected_ids)
    ]
    assert_same_rows(decode_pieces(encoded_df, codec), enumerate(non_null_texts))


def test_executors_apply_normalization_rules_and_user_defined_symbols(spark):
    codec = PieceCodec(
        PieceModel.parse(build_model_file(*_SYNTHETIC_MODELS["unigram with symbols"]))
    )
    encoded_df = encode_pieces(
        documents(spark, [*EDGE_CASE_TEXTS[:-1], "ﬁ\u0323 ½! ½ <m>x"]), codec
    )
    assert [row.parity for row in encoded_df.collect()] == [True] * len(EDGE_CASE_TEXTS)


def test_decode_handles_edge_case_id_lists(spark, codec):
    truncated_utf8_ids = [3 + 0xE4, 3 + 0xB8]
    id_lists = [
        None,
        [],
        [1, 2],
        [32000],
        [-1],
        [None],
        [2**40],
        truncated_utf8_ids,
        [1, *codec.original.encode("a b")],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(enumerate(id_lists), "doc_id bigint, ids array<bigint>"),
        codec,
    )
    assert_same_rows(
        decoded_df, enumerate([None, "", "", None, None, None, None, "��", "a b"])
    )


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and byte-pair"):
        PieceModel.parse(build_model_file(3, False, False, _PIECES))
