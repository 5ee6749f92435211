"""Exact, fast token ids of many texts with a byte-level BPE vocabulary.

A byte-level BPE tokenizer first cuts a text into pieces and encodes each on
its own, and a blank before a non-blank character always starts a piece.  So
the texts are cut at such blanks, each distinct word of a batch is encoded
once, and the ids are put together again.  The ids equal those of encoding
each whole text.  Strings of special tokens inside a text are ordinary text.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Callable
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from redscope.llm.text import ranges

if TYPE_CHECKING:
    from tokenizers import Tokenizer

VOCABULARY_FILE = "byte_bpe_50k.json"

# A blank run of two or more characters that holds a space after its first
# character and does not end right before a word: the cut would split a piece.
_INNER_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\pZ] (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|$)"
# Words of Latin letters with a full stop or comma at most, or several with one or two line feeds between them.
_LETTERS = r"[A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}]+[.,]?"
_LETTERED = rf"^{_LETTERS}(?:\n\n?{_LETTERS})*$"
# A byte that no UTF-8 text holds marks the cuts between parts of words.
_CUT = 0xFF
_WORDS_PER_CALL, _TEXTS_PER_CALL = 4096, 16
# Distinct words and parts of words whose ids a worker process remembers; it starts afresh beyond that.
_REMEMBERED_WORDS = 1_000_000


def vocabulary_path(path: str | None = None) -> str:
    """The tokenizer file: the given path, or the default file in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_characters() -> str:
    """The byte-level alphabet: the character that stands for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printable else next(others)) for b in range(0x100))


class Memory:
    """The ids of distinct strings, found by ``learn`` when a string is first asked for."""

    def __init__(self, learn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.learn = learn
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct strings in order, and how many each has."""
        found = pc.index_in(words, value_set=self.words)
        new = pc.is_null(found).to_numpy(zero_copy_only=False)
        places = pc.fill_null(found, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        if new.any():
            places[new] = len(self.words) + np.arange(new.sum())
            unknown = words.filter(pa.array(new))
            ids, counts = self.learn(unknown)
            self.words = pa.concat_arrays([self.words, unknown])
            self.ids = np.concatenate([self.ids, ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(counts)])
        starts = self.bounds[places]
        counts = self.bounds[places + 1] - starts
        return self.ids[ranges(starts, counts)], counts


class Encoder:
    """Token ids of Arrow string arrays."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # The same model for texts that are cut into pieces already, with a space after each.
        self.piecewise = Tokenizer(self.tokenizer.model)
        self.piecewise.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.spelling = _byte_characters()[:_CUT] + " "
        self.size = self.tokenizer.get_vocab_size()
        self.n_bytes = np.zeros(self.size, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.n_bytes[i] = len(token)  # the byte-level alphabet has one character per byte
        self.parts, self.others = Memory(self._parts), Memory(self._others)

    def _whole(self, texts: list[str], tokenizer: Tokenizer | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of whole texts, and how many each has; few texts at a time, for an encoding is far larger than its ids."""
        ids = [np.zeros(0, np.uint32)]
        for i in range(0, len(texts), _TEXTS_PER_CALL):
            ids += [np.array(e.ids, np.uint32) for e in (tokenizer or self.tokenizer).encode_batch_fast(texts[i : i + _TEXTS_PER_CALL], add_special_tokens=False)]
        return np.concatenate(ids), np.fromiter(map(len, ids[1:]), np.int64, len(texts))

    def _told_apart(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How many of the ids each of several joined strings has, by the strings' bytes."""
        return np.diff(np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(sizes)) + 1, prepend=0)

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of the parts of lettered words: a word with a space or a line feed before it, or a mark."""
        texts, cut = parts.cast(pa.large_binary()).to_pylist(), bytes([_CUT])
        joined = []
        for i in range(0, len(texts), _WORDS_PER_CALL):
            text = (cut + b" ").join([b"", *texts[i : i + _WORDS_PER_CALL]])
            # No space before a mark or a line feed, and a line feed is a piece of its own.
            text = text.replace(cut + b" .", cut + b".").replace(cut + b" ,", cut + b",").replace(cut + b" \n", cut + b"\n" + cut)
            joined.append(codecs.charmap_decode(text, "strict", self.spelling)[0])
        ids, _ = self._whole(joined, self.piecewise)
        spaced = pc.invert(pc.match_substring_regex(parts, r"^[.,\n]")).to_numpy(zero_copy_only=False)
        return ids, self._told_apart(ids, pc.binary_length(parts).to_numpy(zero_copy_only=False) + spaced)

    def _lettered(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of lettered words with a space before them, put together from their parts."""
        for mark in (".", ",", "\n"):
            words = pc.replace_substring(words, mark, " " + mark)
        split = pc.split_pattern(words, " ")
        encoded = pc.dictionary_encode(split.values)
        ids, counts = self.parts.look_up(encoded.dictionary)
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        starts, counts = (np.cumsum(counts) - counts)[codes], counts[codes]
        return ids[ranges(starts, counts)], np.diff(np.concatenate([[0], np.cumsum(counts)])[split.offsets.to_numpy()])

    def _others(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of any words with a space before them: they are joined, encoded and told apart by bytes."""
        texts = words.to_pylist()
        ids, _ = self._whole(["".join([" " + w for w in texts[i : i + _WORDS_PER_CALL]]) for i in range(0, len(texts), _WORDS_PER_CALL)])
        return ids, self._told_apart(ids, pc.binary_length(words).to_numpy(zero_copy_only=False) + 1)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of distinct words with a space before them."""
        if len(self.parts.words) + len(self.others.words) > _REMEMBERED_WORDS:
            self.parts.clear()
            self.others.clear()
        lettered = pc.match_substring_regex(words, _LETTERED)
        return _merged(lettered.to_numpy(zero_copy_only=False), self._lettered(words.filter(lettered)), self.others.look_up(words.filter(pc.invert(lettered))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and n + 1 bounds: text i has ids[bounds[i]:bounds[i+1]]."""
        hard = pc.match_substring_regex(texts, _INNER_BLANK).to_numpy(zero_copy_only=False)
        if hard.any():
            return self._mixed(texts, hard)
        parts = pc.split_pattern(texts, " ")
        bounds = parts.offsets.to_numpy().astype(np.int64)
        first = bounds[:-1]
        encoded = pc.dictionary_encode(parts.values)
        codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # A text's first part has no space before it, so it is encoded apart.
        opening = pc.dictionary_encode(parts.values.take(pa.array(first)))
        codes[first] = len(encoded.dictionary) + opening.indices.to_numpy(zero_copy_only=False)
        found = self._words(encoded.dictionary), self._whole(opening.dictionary.to_pylist())
        table, counts = (np.concatenate(pair) for pair in zip(*found, strict=True))
        starts = np.cumsum(counts) - counts
        ids = table[ranges(starts[codes], counts[codes])]
        return ids, np.concatenate([[0], np.cumsum(counts[codes])])[bounds]

    def _mixed(self, texts: pa.Array, hard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts with inner blank runs whole, the others by words."""
        easy, bounds = self.encode(texts.filter(pa.array(~hard)))
        ids, counts = _merged(hard, self._whole(texts.filter(pa.array(hard)).to_pylist()), (easy, np.diff(bounds)))
        return ids, np.concatenate([[0], np.cumsum(counts)])


def _merged(chosen: np.ndarray, first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of all texts in order, from those of the chosen ones and those of the others."""
    counts, starts = np.zeros(len(chosen), np.int64), np.zeros(len(chosen), np.int64)
    for part, (_, own), offset in ((chosen, first, 0), (~chosen, second, len(first[0]))):
        counts[part], starts[part] = own, np.cumsum(own) - own + offset
    return np.concatenate([first[0], second[0]])[ranges(starts, counts)], counts


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once per worker process."""
    return Encoder(path)
