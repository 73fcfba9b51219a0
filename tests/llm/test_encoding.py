"""Test that cached, chunked encoding exactly matches tokenizing the full text."""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isotherm.llm.encoding import CachingEncoder
from tests.llm.support import BYTES, WORDS, encode

CHARACTERS = " \n\t\r.,;:!?'<|*-1aZЖßéΣİ😀\x00\x1c\x85\xa0\u0301\u2003\u3000"
FRAGMENTS = [*CHARACTERS, "  ", "'s", " the", "word", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    max_size=5,
)


@cache
def forgetful(path, with_spans):
    return CachingEncoder(
        Path(path).read_text(encoding="utf-8"), with_spans, max_cache_bytes=2000
    )


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
@pytest.mark.parametrize("with_spans", [False, True])
@settings(max_examples=400, deadline=None)
@given(texts=TEXTS)
def test_ids_and_spans_match_full_text_encoding(path, with_spans, texts):
    encoded = forgetful(path, with_spans).encode(pa.array(texts, pa.string()))
    text_offset = 0
    assert len(encoded.bounds) == len(texts) + 1
    for text, start, stop in zip(texts, encoded.bounds, encoded.bounds[1:]):
        expected = encode(path, text)
        assert encoded.ids[start:stop].tolist() == expected.ids
        if with_spans:
            assert (
                list(map(tuple, (encoded.spans[start:stop] - text_offset).tolist()))
                == expected.offsets
            )
        text_offset += len(text)


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
def test_code_points_within_words_match_full_text_encoding(path):
    text = " ".join(
        f"{chr(code_point)}a{chr(code_point)}" for code_point in range(0x500)
    )
    assert (
        forgetful(path, False).encode(pa.array([text])).ids.tolist()
        == encode(path, text).ids
    )


def test_falls_back_to_full_text_when_chunking_is_unsupported():
    tokenizer_config = json.loads(Path(BYTES).read_text(encoding="utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    expected = Tokenizer.from_str(json.dumps(tokenizer_config)).encode(text).ids
    assert (
        CachingEncoder(json.dumps(tokenizer_config))
        .encode(pa.array([text]))
        .ids.tolist()
        == expected
    )
