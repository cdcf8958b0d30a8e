"""Token ids by a word-level BPE vocabulary, at the speed of a dictionary lookup.

The vocabulary drops white space and never merges across it, so the ids of a
text are the ids of its space-separated words in a row. Closing punctuation is
a unit of its own and capitals count as small letters, so "Word," takes the ids
of "word" and ",". Each worker encodes such a part with the tokenizers library
once and keeps its ids; a corpus repeats most of them, so few reach the library.
"""

from __future__ import annotations

import codecs
import functools
import itertools
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

LATIN_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
#: Letters and digits that the vocabulary's normal form does not end in a mark, which would join punctuation after it.
CLOSED_BY_PUNCTUATION = "".join(
    c for c in map(chr, range(1 << 16)) if c.isalnum() and unicodedata.normalize("NFC", c).lower()[-1].isalnum()
)


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size`` of them, at least doubled when it must grow."""
    if size <= len(values):
        return values
    grown = np.zeros(max(size, 2 * len(values)), dtype=values.dtype)
    grown[: len(values)] = values
    return grown


def _gather(values: np.ndarray, starts: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``found`` of ``values`` in a row, and where each ends among them, after a leading 0.

    Run i reaches from ``starts[i]`` to ``starts[i + 1]``.
    """
    first = starts[found]
    lengths = starts[found + 1] - first
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])], ends


def _parts(words: pa.LargeStringArray) -> pa.LargeStringArray:
    """Two strings for each word: the word, and the punctuation that closes it or nothing.

    Words of Latin letters alone are in small letters.
    """
    bare = pc.utf8_rtrim(words, string.punctuation)
    size = pc.binary_length(bare).to_numpy()
    closed = pc.binary_length(pc.utf8_rtrim(bare, CLOSED_BY_PUNCTUATION)).to_numpy() < size
    _, offsets, data = words.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[words.offset :][: len(words) + 1]
    cuts = np.where(closed, starts[:-1] + size, starts[1:])
    bounds = np.append(np.column_stack([starts[:-1], cuts]), starts[-1])
    parts = pa.LargeStringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), data)
    latin = pc.equal(pc.binary_length(pc.utf8_ltrim(parts, LATIN_LETTERS)), 0)
    return pc.if_else(latin, pc.utf8_lower(parts), parts)


class WordEncoder:
    """Encodes texts to the ids that the tokenizers library gives for them, without special tokens.

    Keeps the ids of up to about ``max_words`` words, some 200 bytes each.
    """

    def __init__(self, definition: str, max_words: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.units = self.tokenizer.model.tokenize
        # The vocabulary's own spelling of the bytes of Latin letters.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        spelling = {byte: unit for c in LATIN_LETTERS for byte, unit in zip(c.encode(), spelled(c)[0][0])}
        self.spelling = "".join(spelling.get(byte, "\ufffe") for byte in range(256))  # U+FFFE: none
        self.max_words = max_words
        self.forget_all()

    def forget_all(self) -> None:
        """Drop every word, for the time until the next texts come."""
        self.index = {"": 0}
        self.starts = np.zeros(1 << 16, dtype=np.int64)  # word i has the ids from starts[i] to starts[i + 1]
        self.ids = np.zeros(1 << 18, dtype=np.uint32)
        self.uses = np.zeros(1 << 16, dtype=np.int64)  # batches that held word i

    def _forget(self) -> None:
        """Drop the words that the fewest batches held, until half the room is free."""
        uses, least = self.uses[1 : len(self.index)], 2
        while (uses >= least).sum() > self.max_words // 2:
            least += 1
        kept = np.flatnonzero(np.append(True, uses >= least))
        words = list(self.index)  # in the order of their numbers
        ids, ends = _gather(self.ids, self.starts, kept)
        self.index = {words[i]: n for n, i in enumerate(kept.tolist())}
        self.ids[: len(ids)], self.starts[: len(ends)] = ids, ends
        self.uses[: len(kept)] = self.uses[kept] // 2
        self.uses[len(kept) :] = 0

    def _word_ids(self, word: str) -> list[int]:
        """Ids of one word. A word of small Latin letters is one unit, so the vocabulary can be asked directly."""
        if not word.isalpha() or not word.isascii() and max(word) > "\u00ff":
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        spelled = word if word.isascii() else codecs.charmap_decode(word.encode(), "strict", self.spelling)[0]
        return [t.id for t in self.units(spelled)]

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode and remember new words; returns their numbers."""
        ids, ends = [], []
        for word in words:
            ids += self._word_ids(word)
            ends.append(len(ids))
        first, last = len(self.index), len(self.index) + len(words)
        used = int(self.starts[first])
        self.index.update(zip(words, range(first, last)))
        self.starts = _with_room(self.starts, last + 1)
        self.uses = _with_room(self.uses, last)
        self.ids = _with_room(self.ids, used + len(ids))
        self.starts[first + 1 : last + 1] = used + np.array(ends)
        self.ids[used : used + len(ids)] = ids
        return np.arange(first, last)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text closed by the end-of-document id, and the texts' lengths."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        coded = split.flatten().dictionary_encode()
        parts = _parts(coded.dictionary).dictionary_encode()
        words = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.index) > self.max_words:
            self._forget()
        known = np.fromiter(map(self.index.get, words, itertools.repeat(-1)), dtype=np.int64, count=len(words))
        if (new := np.flatnonzero(known < 0)).size:
            known[new] = self._learn([words[i] for i in new])
        self.uses[known] += 1
        ids, ends = _gather(self.ids, self.starts, known[parts.indices.to_numpy()])
        ids, ends = _gather(ids, ends[::2], coded.indices.to_numpy())
        text_ends = ends[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(ids, text_ends, END_OF_DOCUMENT), np.diff(text_ends, prepend=0) + 1


@functools.lru_cache(maxsize=1)
def word_encoder(definition: bytes, max_words: int) -> WordEncoder:
    """The encoder of a vocabulary file, kept by each Python worker with the words it has seen."""
    return WordEncoder(definition.decode(), max_words)
