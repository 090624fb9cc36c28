"""Token ids of many texts at once.

Texts repeat their words, and a tokenizer that never joins text across white
space gives a word the same ids everywhere.  So each different word is
tokenized once per worker and the ids of whole texts are put together from them.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from stowage.llm.text_arrays import words

#: Words from which on a worker forgets those that it met only once.
MOST_WORDS = 400_000

_BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def places(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each run, `count` numbers of each, one run after the other."""
    stop = np.cumsum(count)
    return np.repeat(start - (stop - count), count) + np.arange(stop[-1] if len(stop) else 0)


class WordIds:
    """Ids of words under the tokenizer file `path`, remembered by word hash.

    Most different words of a large corpus are rare, so remembering them all
    would take ever more memory and save little work.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.names = np.zeros(0, np.uint64)
        self.start = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)  # met since it was learned, or since others were forgotten
        self.ids = np.zeros(0, np.uint32)

    def forget(self) -> None:
        """Leave only the words that were met again."""
        self.ids = self.ids[places(self.start[self.again], self.count[self.again])]
        self.names, self.count = self.names[self.again], self.count[self.again]
        self.start = np.cumsum(self.count) - self.count
        self.again = np.zeros(len(self.names), bool)

    def whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, word: str, stems: dict[str, list[int]]) -> list[int]:
        """Letters with at most one mark behind them, the usual case, need only
        the model: nothing splits or normalises them but for lower case.
        `stems` gets the ids of letters and marks, for words that share them."""
        stem, mark = (word, "") if word[-1:].isalpha() else (word[:-1], word[-1:])
        small = stem.lower()
        plain = stem.isalpha() and small.isalpha() and "Σ" not in stem and (
            word.isascii() or len(small) == len(stem) and unicodedata.is_normalized("NFC", word) and unicodedata.is_normalized("NFC", small)
        )
        if not plain or mark and mark not in ".,;:!?":
            return self.whole(word)
        if small not in stems:
            spelled = small if small.isascii() else _BYTES.pre_tokenize_str(small)[0][0]
            stems[small] = [t.id for t in self.tokenizer.model.tokenize(spelled)]
        if not mark:
            return stems[small]
        if mark not in stems:
            stems[mark] = self.whole(mark)
        return stems[small] + stems[mark]

    def learn(self, names: np.ndarray, spelled: list[str]) -> None:
        """Add words, by ascending hash."""
        stems: dict[str, list[int]] = {}
        lists = [self.encode(w, stems) for w in spelled]
        count = np.array([len(x) for x in lists], np.int64)
        start = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(lists), np.uint32, int(count.sum()))])
        at = np.searchsorted(self.names, names)
        self.names = np.insert(self.names, at, names)
        self.start = np.insert(self.start, at, start)
        self.count = np.insert(self.count, at, count)
        self.again = np.insert(self.again, at, False)

    def encode_texts(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by `end`, and where each text begins."""
        w = words(texts, lower=False)
        names, first, at = np.unique(w.hashes, return_index=True, return_inverse=True)
        if len(self.names) > MOST_WORDS:
            self.forget()
        old = np.isin(names, self.names, assume_unique=True)
        self.again[np.searchsorted(self.names, names[old])] = True
        new = np.flatnonzero(~old)
        if len(new):
            stops = np.append(w.starts[1:], len(w.data))
            text = np.searchsorted(w.bounds, first[new], side="right")
            stops = np.minimum(stops[first[new]], w.offsets[text])
            data = w.data.tobytes()
            space = b" \t\n\v\f\r"
            begins = w.starts[first[new]].tolist()
            self.learn(names[new], [data[a:b].rstrip(space).decode() for a, b in zip(begins, stops.tolist(), strict=True)])
        known = np.searchsorted(self.names, names)
        start, count = self.start[known][at], self.count[known][at]
        if end is not None:  # one more word behind each text
            start, count = np.insert(start, w.bounds[1:], -1), np.insert(count, w.bounds[1:], 1)
        ids = self.ids[np.maximum(places(start, count), 0)] if len(self.ids) else np.zeros(int(count.sum()), np.uint32)
        bounds = w.bounds + (np.arange(len(w.bounds)) if end is not None else 0)
        edges = np.concatenate([[0], np.cumsum(count)])[bounds]
        if end is not None:
            ids[edges[1:] - 1] = end
        return ids, edges


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One per worker, so that tasks share what earlier ones learned."""
    return WordIds(path)
