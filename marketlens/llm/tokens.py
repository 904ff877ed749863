"""Token ids of whole texts, tokenising each distinct stretch of text once.

A text is cut where the tokenizer itself always cuts, so the pieces can be
tokenised apart. Words repeat a lot; a slice of text therefore holds far fewer
distinct pieces than pieces, and only those go through the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.text import SLICE_BYTES, Hasher, joined

#: Bytes of text whose distinct pieces are gathered at a time.
TOKEN_SLICE_BYTES = 3 << 20

#: Distinct pieces whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

#: Places for the hashes of remembered pieces, as a power of two; twice as many as pieces.
_PLACE_BITS = 21

_LETTER, _DIGIT, _SPACE, _QUOTE, _MARK, _OTHER = range(6)

_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[33:127] = [_LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _MARK for b in range(33, 127)]
_KINDS[ord("'")] = _QUOTE
_KINDS[ord(" ")] = _SPACE


def _pairs(kinds: dict[int, tuple[int, ...]]) -> np.ndarray:
    """A table that is True at 8 * kind + next kind for the given pairs."""
    table = np.zeros(64, bool)
    for before, after in kinds.items():
        table[[8 * before + x for x in after]] = True
    return table


#: Neighbours between which a tokenizer always cuts if it splits off runs of
#: letters, of digits and of marks. A quote stays with what follows ("'s").
_CUT_BETWEEN = _pairs({_LETTER: (_DIGIT, _QUOTE, _MARK), _DIGIT: (_LETTER, _QUOTE, _MARK), _MARK: (_LETTER, _DIGIT)})

#: The last of several spaces goes with the word after it, so there is a cut before it.
_CUT_BEFORE = _pairs({_SPACE: (_LETTER, _DIGIT, _QUOTE, _MARK)})


def word_cuts(data: np.ndarray) -> np.ndarray:
    """True at the first byte of each piece."""
    kind = _KINDS[data]
    # Letters of Latin-1 take two bytes, the first 0xC3; the two signs among them are no letters.
    latin = np.flatnonzero(data[:-1] == 0xC3)
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    kind[latin] = kind[latin + 1] = _LETTER
    pair = (kind[:-1] << 3) | kind[1:]
    cut = np.zeros(len(data), bool)
    cut[1:] = _CUT_BETWEEN[pair]
    cut[:-1] |= _CUT_BEFORE[pair]
    return cut


def distinct_pieces(texts: pa.Array, cuts) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pieces, the piece number at each place, and the n + 1 bounds of the texts."""
    data, offsets = joined(texts)
    start = cuts(data)
    start[offsets[:-1]] = True
    start[offsets[1:] - 1] = True  # the newline put after each text is a piece that gets dropped
    at = np.flatnonzero(start)
    size = len(at)
    array = pa.Array.from_buffers(
        pa.large_string(), size, [None, pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)])
    coded = array.dictionary_encode()
    codes = coded.indices.to_numpy()
    keep = np.ones(size, bool)
    keep[np.searchsorted(at, offsets[1:] - 1)] = False
    bounds = np.concatenate(([0], np.cumsum(keep)))[np.searchsorted(at, offsets)]
    return coded.dictionary.to_pylist(), codes[keep], bounds


@lru_cache(4)
def tokenizer(path: str, plain: bool = False):
    """The tokenizer of a JSON file, single-threaded: Spark's tasks are the parallelism.

    With ``plain``, special strings inside texts are ordinary text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.encode_special_tokens = plain
    return found


class PieceIds:
    """Token ids of pieces of text, remembered from slice to slice.

    The ids of piece ``c`` are ``flat[start[c] : start[c] + size[c]]``. Pieces are told apart by 64-bit
    hashes, kept in an array with room to spare: a piece stands at the place that its
    hash names or, if that was taken, soon after.
    """

    def __init__(self, path: str, plain: bool = False):
        self.model = tokenizer(path, plain)
        self.forget()

    def forget(self) -> None:
        self.key, self.code = np.zeros(1 << _PLACE_BITS, np.uint64), np.zeros(1 << _PLACE_BITS, np.int32)
        self.size, self.start, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _find(self, key: np.ndarray) -> np.ndarray:
        """The piece number of each hash, -1 if it is new."""
        place = (key >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)
        there = self.key[place]
        code = np.where(there == key, self.code[place], -1)
        left = np.flatnonzero((there != key) & (there != 0))
        while len(left):
            place[left] = at = (place[left] + 1) & (len(self.key) - 1)
            there = self.key[at]
            same = there == key[left]
            code[left[same]] = self.code[at[same]]
            left = left[~same & (there != 0)]
        return code

    def _put(self, key: np.ndarray, code: np.ndarray) -> None:
        """Remember distinct new hashes; of several that want one place, the last written has it."""
        place = (key >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)
        while len(key):
            free = self.key[place] == 0
            self.key[place[free]] = key[free]
            mine = self.key[place] == key
            self.code[place[mine]] = code[mine]
            key, code, place = key[~mine], code[~mine], (place[~mine] + 1) & (len(self.key) - 1)

    def codes(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The numbers of the pieces data[begin:end]; new ones are tokenised."""
        key = np.concatenate([np.zeros(0, np.uint64), *(
            Hasher(data[begin[a] : end[b - 1]]).of(begin[a:b] - begin[a], end[a:b] - begin[a])
            for a, b in pairwise(np.unique(np.searchsorted(begin, [*range(0, len(data), SLICE_BYTES // 2), len(data)]))))])
        key |= np.uint64(1)  # 0 marks a free place
        code = self._find(key)
        missing = np.flatnonzero(code < 0)
        if len(missing):
            new, first, number = np.unique(key[missing], return_index=True, return_inverse=True)
            if len(self.size) + len(new) > REMEMBERED and len(self.size):
                self.forget()
                return self.codes(data, begin, end)
            first = missing[first]
            pieces = [data[a:b].tobytes().decode() for a, b in zip(begin[first].tolist(), end[first].tolist())]
            found = [e.ids for e in self.model.encode_batch_fast(pieces, add_special_tokens=False)]
            size = np.fromiter(map(len, found), np.int64, len(found))
            code[missing] = len(self.size) + number
            if len(new) <= REMEMBERED:
                self._put(new, np.arange(len(self.size), len(self.size) + len(new), dtype=np.int32))
            self.size = np.concatenate([self.size, size])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))])
            self.start = np.cumsum(self.size) - self.size
        return code


@lru_cache(1)
def _piece_ids(path: str, plain: bool = False) -> PieceIds:
    return PieceIds(path, plain)


class Encoded:
    """Token ids of a slice of texts; ``ids(i)`` are those of text i."""

    def __init__(self, texts: pa.Array, path: str, plain: bool = False):
        model = tokenizer(path, plain)
        texts = pc.fill_null(texts, "")
        special = np.zeros(len(texts), bool)
        for token in () if plain else model.get_added_tokens_decoder().values():
            special |= pc.match_substring(texts, token.content).to_numpy(zero_copy_only=False)
        # Special strings would be cut up; texts that hold one are tokenised whole.
        self.whole = {
            int(i): np.array(model.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
            for i in np.flatnonzero(special)
        }
        data, offsets = joined(texts)
        start = word_cuts(data)
        start[offsets[:-1]] = True
        start[offsets[1:] - 1] = True  # the newline put after each text belongs to none
        begin = np.flatnonzero(start)
        end = np.append(begin[1:], len(data))
        own = np.ones(len(begin), bool)
        own[np.searchsorted(begin, offsets[1:] - 1)] = False
        begin, end = begin[own], end[own]
        self.bounds = np.searchsorted(begin, offsets)
        known = _piece_ids(path, plain)
        self.codes = known.codes(data, begin, end)
        self.size, self.start, self.flat = known.size, known.start, known.flat

    def ids(self, i: int) -> np.ndarray:
        if i in self.whole:
            return self.whole[i]
        codes = self.codes[self.bounds[i] : self.bounds[i + 1]]
        size = self.size[codes]
        end = np.cumsum(size)
        if not len(end):
            return np.zeros(0, np.uint32)
        return self.flat[np.arange(end[-1]) + np.repeat(self.start[codes] - end + size, size)]
