import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from shelflens.llm.words import TokenizedTexts
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.text("aAbZ09 \t\n\x0b\0.,—\u00a0éЖ😀", max_size=40), min_size=1, max_size=6
)


def decode_words(tokenized: TokenizedTexts) -> list[list[str]]:
    words = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    return [
        words[start:end] for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ]


@given(TEXTS)
def test_tokenization_respects_text_boundaries(texts):
    column = pa.array(["sliced off", *texts])[1:]
    assert decode_words(TokenizedTexts.between_spaces(column)) == [
        split_words(text.lower()) for text in texts
    ]
    assert decode_words(TokenizedTexts.alphanumeric(column)) == [
        regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in texts
    ]


@given(st.lists(st.text("ab\0", min_size=1, max_size=26), max_size=40))
def test_word_hashes_are_consistent_and_do_not_collide(words):
    hashes = TokenizedTexts.between_spaces(pa.array([" ".join(words)])).hashes()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
