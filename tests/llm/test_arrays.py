import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm.arrays import LOWERCASE_WORDS_TABLE, Texts

PIECES = st.sampled_from(
    ["a", "A", "É", "é", " ", "\n", "\x0b", "\xa0", "\0", "abcdefgh"]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=12).map("".join), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_words_and_hashes_match_whitespace_split(texts, chunk_bytes):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    expected = [(text or "").encode().lower().split() for text in texts]
    word_hash_pairs = set()
    for row_slice, chunk in Texts.of(column).chunks(chunk_bytes):
        words = chunk.words(LOWERCASE_WORDS_TABLE)
        assert words.per_text.tolist() == list(map(len, expected[row_slice]))
        word_hash_pairs |= set(
            zip(sum(expected[row_slice], []), words.hashes().tolist(), strict=True)
        )
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len({word_hash for _, word_hash in word_hash_pairs})
    )
    assert set(dict(word_hash_pairs)) == set(sum(expected, []))
