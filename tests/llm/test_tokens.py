import functools
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from namesake.llm import tokens
from namesake.llm.tokens import TokenEncoder, tokenizer_file
from namesake.llm.words import split_words
from tests.llm.texts import EDGE_CASE_ROWS, make_prose, words

TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = [
    *"aZé Σ\n\t\r,.!'1\x00\x1c\x85\u00a0\u0301\u2003\u3000東🙂",
    *("  ", "'s", "'ll", " the", "<|endoftext|>", "internationalisation"),
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


@functools.cache
def both_encoders(path: str) -> tuple[TokenEncoder, Tokenizer]:
    return TokenEncoder(path, end_id=7), Tokenizer.from_file(path)


def assert_same_ids(path: str, texts: list[str | None]) -> None:
    encoder, reference = both_encoders(path)
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert both_encoders(tokenizer_file(name))[0].by_word
    assert_same_ids(tokenizer_file(name), texts)


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_POOL_IDS", 50)
    monkeypatch.setattr(tokens, "_SLOT_BITS", 4)
    both_encoders.cache_clear()
    for seed in range(4):
        assert_same_ids(
            tokenizer_file(TOKENIZERS[0]), [make_prose(seed, 5 + 100 * (seed % 2))]
        )
    both_encoders.cache_clear()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Tokenizer.from_file(tokenizer_file(TOKENIZERS[0])).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    assert not both_encoders(str(path))[0].by_word
    assert_same_ids(str(path), ["one, two.", "", "three"])


@settings(deadline=None)
@given(texts=TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    texts = (
        texts
        + [text for _, text in EDGE_CASE_ROWS[:5]]
        + ["abcdefgh12345678X 12345678abcdefghx"]
    )
    actual = split_words(pa.array(texts, pa.string()))
    expected = [words(text) for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    pairs = set(zip(actual.hashes().tolist(), sum(expected, [])))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
