"""Token ids of whole texts by a public tokenizer file, with repeated words encoded once."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cellscope.llm.text import slices

#: Words remembered by a process; beyond that the rarer half is forgotten.
CACHED_WORDS = 500_000
#: Bytes of the texts encoded at once.
SLICE_BYTES = 1 << 21
#: New words handed to the tokenizer at once.
RUN = 1000


def _marked(letters: bytes) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(letters)] = True
    return marks


_BLANK = _marked(b"\t\n\v\f\r ")
_LETTER = _marked(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PUNCTUATION = _marked(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")  # of ASCII, without the apostrophe
#: White space outside ASCII, as the numbers that its bytes in UTF-8 make.
_WIDE_BLANKS = {
    size: [int.from_bytes(c.encode(), "big") for c in blanks]
    for size, blanks in ((2, "\x85\xa0"), (3, "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"))
}
_WIDE_LEAD = _marked(b"\xc2\xe1\xe2\xe3")


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts begin: before white space that follows a word, and before the marks that end a word."""
    blank = _BLANK[data]
    after_blank = blank.copy()  # the byte ends a white space character
    lead = np.flatnonzero(_WIDE_LEAD[data])
    if len(lead):
        padded = np.append(data, [0, 0]).astype(np.int32)
        two = padded[lead] << 8 | padded[lead + 1]
        after_blank[lead[np.isin(two, _WIDE_BLANKS[2])] + 1] = True
        after_blank[lead[np.isin(two << 8 | padded[lead + 2], _WIDE_BLANKS[3])] + 2] = True
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = blank[1:] & ~after_blank[:-1]
    begins[offsets] = True
    ends = np.flatnonzero(begins[1:])  # last bytes of pieces
    firsts = np.flatnonzero(begins[:-1])
    letters = np.maximum.accumulate(np.where(_PUNCTUATION[data], np.int32(-1), np.arange(len(data), dtype=np.int32)))[ends]
    marks = (letters >= firsts) & (letters < ends)
    begins[letters[marks & _LETTER[data[letters]]] + 1] = True
    return np.flatnonzero(begins[:-1])


class Encoder:
    """Encodes texts to ids, without special tokens.

    Both byte-level and word-end vocabularies split texts before white space, so each word
    with the white space before it is encoded by itself. They also split a letter from
    punctuation after it, so the marks at a word's end go by themselves, and a word is
    remembered once, whatever follows it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[bytes, int] = {}
        self._ids, self._starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self._uses = np.zeros(0, np.int64)  # slices that held a word

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self._uses, kind="stable")[: CACHED_WORDS // 2])
        words = list(self._known)
        self._known = {words[i]: k for k, i in enumerate(kept.tolist())}
        lengths = np.diff(self._starts)
        self._ids = self._ids[np.repeat(np.isin(np.arange(len(words)), kept), lengths)]
        self._starts = np.concatenate(([0], np.cumsum(lengths[kept])))
        self._uses = self._uses[kept] // 2

    def _learn(self, words: list[bytes]) -> None:
        new = [w for w in words if w not in self._known]
        if not new:
            return
        ids, lengths = [self._ids], []
        for i in range(0, len(new), RUN):
            part = [w.decode() for w in new[i : i + RUN]]
            run = self._tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids.append(np.array(run.ids, np.uint32))
            lengths.append(np.bincount(np.array(run.word_ids, np.int64), minlength=len(part)))
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(np.concatenate(lengths))])
        self._ids = np.concatenate(ids)
        self._uses = np.concatenate([self._uses, np.zeros(len(new), np.int64)])

    def _encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.full(len(offsets) - 1, end, np.uint32), np.arange(len(offsets))
        if len(self._known) > CACHED_WORDS:
            self._forget()
        firsts = _pieces(data, offsets)
        bounds = pa.array(np.append(firsts, len(data))).buffers()[1]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(firsts), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(words)
        place = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        self._uses[place] += 1
        place = place[pieces.indices.to_numpy()]
        lengths = self._starts[place + 1] - self._starts[place]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        ids = self._ids[np.repeat(self._starts[place] - ends[:-1], lengths) + np.arange(ends[-1])]
        starts = ends[np.searchsorted(firsts, offsets)]
        return np.insert(ids, starts[1:], end), starts + np.arange(len(starts))

    def slices(self, texts: pa.Array, end: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, row after the last, ids, starts) for runs of whole texts.

        ids are those of all texts of the run, each followed by the id end; starts tells where each
        text's ids begin, plus the total. NULL counts as empty.
        """
        for first, stop, data, offsets in slices(texts, SLICE_BYTES):
            yield first, stop, *self._encode(data, offsets, end)


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
