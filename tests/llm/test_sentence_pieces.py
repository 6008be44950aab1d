import hashlib
import os
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from playmart.llm import queries, sentence_pieces
from playmart.llm.arrays import Texts
from playmart.llm.sentence_pieces import decode, encode
from tests.llm.corpus import (
    create_df,
    create_documents_df,
    generate_text,
    read_column,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic fragments that normalisation expands, shortens or removes, or that are out of vocabulary.
FRAGMENTS = [
    *[
        "the",
        "Hello",
        "ing",
        "12",
        "<s>",
        "<0x41>",
        "<unk>",
        "<ｘ>",
        "<ｘ>  y",
        "🜁",
        "🎵",
        "東京",
    ],
    *[" ", " ", "  ", "\t", "\n", "\r\n", "\xa0", "　", "▁", "\0", "\x01", "​", "�"],
    *["é", "́", "Ǻ", "ﬁ", "Ａ", "㍿", "ﷺ", "¨", "ｶﾞ", "각"],
]


def field(field_number: int, value: int | bytes) -> bytes:
    """Encode a protobuf message field."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def encode_normalizer_spec(
    name: str | None, add_dummy_prefix: bool, trim_whitespace: bool
) -> bytes:
    charsmap_dir = Path(sentencepiece.__file__).parent / "package_data"
    charsmap = (charsmap_dir / f"{name}.bin").read_bytes() if name else b""
    return field(
        3, field(2, charsmap) + field(3, add_dummy_prefix) + field(4, trim_whitespace)
    )


def piece(text: str, kind: int = 1) -> bytes:
    return field(1, field(1, text.encode()) + field(3, kind))


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


# Later protobuf fields override earlier ones, so model variants can be built without training.
VARIANTS = {
    "as given": lambda model: model,
    "trimmed": lambda model: model + encode_normalizer_spec(None, True, True),
    "compatibility forms": lambda model: model
    + encode_normalizer_spec("nmt_nfkc", True, True),
    "case folded, no prefix": lambda model: model
    + encode_normalizer_spec("nfkc_cf", False, False),
    "user symbols": lambda model: model
    + encode_normalizer_spec("nmt_nfkc", True, False)
    + piece("<ｘ>", 4)
    + piece("e▁y", 4),
    "unigrams without byte fallback": lambda _: piece("<unk>", 2)
    + b"".join(map(piece, ["▁", "t", "h", "e", "▁the", "é", "f", "i"]))
    + encode_normalizer_spec("nmt_nfkc", True, True),
}


@pytest.mark.parametrize("variant", VARIANTS)
def test_ids_spans_and_decoded_texts_match_sentencepiece(
    spark, monkeypatch, model_path, tmp_path, variant
):
    monkeypatch.setattr(sentence_pieces, "CHUNK_BYTES", 500)
    path = tmp_path / "variant.model"
    path.write_bytes(VARIANTS[variant](Path(model_path).read_bytes()))
    rng = random.Random(1)
    texts = FRAGMENTS + ["".join(rng.choices(FRAGMENTS, k=n % 9)) for n in range(3000)]

    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    expected = []
    for text in texts:
        spans = reference.encode_as_offset_mapping(text.encode())["offsets"]
        ids = reference.encode(text)
        offsets = ([span[i] for span in spans] for i in (0, 1))
        expected.append((text, ids, *offsets, reference.decode(ids) if ids else ""))
    result_df = decode(encode(create_documents_df(spark, texts), str(path)), str(path))
    assert_same_rows(
        result_df.select("text", "ids", "starts", "ends", "decoded"), expected
    )


@pytest.mark.parametrize("variant", VARIANTS)
def test_chunking_preserves_ids_and_spans(monkeypatch, model_path, variant):
    monkeypatch.setattr(sentence_pieces, "CHUNK_BYTES", 1)
    model_proto = VARIANTS[variant](Path(model_path).read_bytes())
    model = sentence_pieces._PieceModel(model_proto)
    rng = random.Random(2)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    for length in range(600):
        text = "".join(rng.choices(FRAGMENTS + [" ", "a"] * 8, k=length % 30))
        encoded = model.encode(
            Texts.of(pa.array([text])), add_start=False, add_end=False
        )
        ids, starts, ends = (column[0].as_py() for column in encoded)
        spans = reference.encode_as_offset_mapping(text.encode())["offsets"]
        assert (ids, list(zip(starts, ends))) == (
            reference.encode(text),
            list(map(tuple, spans)),
        )


@pytest.mark.parametrize(
    "phrase", ["the quick fox meets a lazy dog ", "東京で猫が犬に会った。"]
)
def test_peak_memory_for_long_text_is_proportional_to_output_size(
    monkeypatch, model_path, phrase
):
    monkeypatch.setattr(sentence_pieces, "CHUNK_BYTES", 1 << 15)
    model = sentence_pieces._PieceModel.read(model_path)
    model.encode(Texts.of(pa.array(["warm"])), add_start=False, add_end=True)
    text = Texts.of(pa.array([phrase * 100_000]))
    tracemalloc.start()
    try:
        columns = model.encode(text, add_start=False, add_end=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * sum(column.nbytes for column in columns)


def test_text_without_spaces_splits_only_at_token_boundaries(monkeypatch, model_path):
    monkeypatch.setattr(sentence_pieces, "CHUNK_BYTES", 50)
    model = sentence_pieces._PieceModel.read(model_path)
    text = "".join(
        random.Random(3).choices(["the", "ing", "東京", "猫", "。", "12", "🜁"], k=5000)
    )
    source = Texts.of(pa.array([text]))
    split_points = list(model.normaliser.seams(source, 50, model.may_part))
    assert len(split_points) > len(source.data) / 100
    assert not model.may_part(b"th") and model.may_part("京猫".encode())
    ids, _, _ = model.encode(source, add_start=False, add_end=False)
    assert ids[0].as_py() == model.decoder.encode(text)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model_path):
    long_text = generate_text(1, 300_000) + "東" * 50_000
    rows = [(1, None), (2, ""), (None, "é a"), (None, "é a"), (3, long_text)]
    documents = with_conflicting_columns(create_df(spark, rows)).selectExpr(
        "*", "1 IDS", "2 decoded"
    )
    result_df = decode(
        encode(documents, model_path, add_start=True, add_end=True), model_path
    )
    short_texts_df = result_df.filter("doc_id IS DISTINCT FROM 3").select(
        "ids", "starts", "ends", "words"
    )
    assert_same_rows(
        short_texts_df,
        [([1, 2], [0, 0], [0, 0], "mine")] * 2
        + [([1, 1233, 264, 2], [0, 0, 2, 4], [0, 2, 4, 4], "mine")] * 2,
    )
    spans_are_contiguous = (
        "slice(starts, 2, size(ids) - 1) = slice(ends, 1, size(ids) - 1)"
    )
    assert result_df.filter(
        f"decoded = coalesce(text, '') AND {spans_are_contiguous}"
    ).count() == len(rows)
    assert encode(create_documents_df(spark, []), model_path).collect() == []
    assert encode(create_documents_df(spark, [None]), model_path).first().ids == []


def test_decode_skips_nulls_and_rejects_unknown_ids(spark, model_path):
    ids_df = spark.sql("VALUES array(264L, NULL, 264L), NULL, array() AS t (ids)")
    assert_same_rows(
        decode(ids_df, model_path).select("decoded"), [("a a",), ("",), ("",)]
    )
    with pytest.raises(Exception, match="(?i)out of range|invalid id"):
        decode(spark.sql("SELECT array(32000) AS ids"), model_path).collect()


def test_query_digests_match_sentencepiece(spark, data_root, model_path):
    data_dir = data_root / "sf0.01"
    reference = sentencepiece.SentencePieceProcessor(model_file=model_path)
    expected = []
    for doc_id, text in zip(
        *(read_column(data_dir, "documents", c) for c in ("doc_id", "text"))
    ):
        ids = reference.encode(text, add_eos=True)
        digest_inputs = (" ".join(map(str, ids)), reference.decode(ids))
        digests = (
            hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs
        )
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_same_rows(queries.piece_round_trips(spark, str(data_dir)), expected)
