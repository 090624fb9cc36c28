"""Token ids of texts, and what a worker remembers of their words."""

from __future__ import annotations

import os
import random
import tracemalloc

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stowage.llm import token_ids


@pytest.fixture
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_words(n: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices("aeioulnrst", k=12)) for _ in range(n)]


def test_ids_stay_right_when_rare_words_are_forgotten(path, monkeypatch):
    monkeypatch.setattr(token_ids, "MOST_WORDS", 50)
    known, tokenizer, rare = token_ids.WordIds(path), Tokenizer.from_file(path), made_up_words(600)
    often = ["The", "the,", "Straße", "naïve.", "x=1", "12,5"]
    most = 0
    for i in range(0, len(rare), 30):
        texts = [" ".join([*often, *rare[i : i + 30]]), "", " \n", " ".join(rare[max(0, i - 30) : i : 7])]
        ids, edges = known.encode_texts(pa.array(texts), 0)
        for text, a, b in zip(texts, edges[:-1], edges[1:], strict=True):
            assert ids[a:b].tolist() == [*tokenizer.encode(" ".join(text.split()), add_special_tokens=False).ids, 0]
        most = max(most, len(known.names))
    assert 50 < most < 120  # what one call adds comes on top
    for texts in ([], [""], [" ", ""]):
        assert token_ids.WordIds(path).encode_texts(pa.array(texts, pa.string()), 0)[0].tolist() == [0] * len(texts)


def test_a_remembered_word_takes_few_bytes(path):
    known, words = token_ids.WordIds(path), made_up_words(20_000)
    known.encode_texts(pa.array(["one text"]), 0)
    tracemalloc.start()
    try:
        for i in range(0, len(words), 2_000):
            known.encode_texts(pa.array([" ".join(words[i : i + 2_000])]), 0)
        taken = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(known.names) > 19_900
    assert taken < 100 * len(words)
