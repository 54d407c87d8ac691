"""Token ids of whole texts, with each distinct word encoded once.

A byte-pair tokenizer cuts a text into words before it merges anything, and
never joins a character to a white space that follows it.  A text can
therefore be cut before any white space that follows another character, its
parts encoded one by one, and the ids put in a row: the result equals that of
encoding the whole text.  Most words repeat, so a bounded memory of encoded
words saves most of the work.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa

OVERHEAD = 200
"""Bytes that a remembered word takes beside its letters and ids."""
OTHER_SPACE = re.compile(r"[^\S \n]")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """The tokenizer of a file, one thread per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.cache
def shared_encoder(path: str) -> "WordEncoder":
    """The one encoder of a Python worker for a tokenizer file, so that its tasks don't learn the same words again."""
    return WordEncoder(path)


def cut_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the spaces and line ends before it, and the number of words before each text and in all."""
    joined = b"".join(texts)
    data, ends = np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, texts)])
    white = (data == 32) | (data == 10)
    begins = np.append(white, True)
    begins[1:-1] &= ~white[:-1]
    begins[ends] = True
    starts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(joined)])
    return words, np.searchsorted(starts, ends)


class WordEncoder:
    """Encodes texts to ids, stored as little-endian unsigned 32-bit integers.

    ``max_bytes`` bounds what remembered words take; when it is reached, the
    memory starts anew, which changes the speed and not the result.
    """

    def __init__(self, path: str, max_bytes: int = 160_000_000):
        self.tokenizer = load_tokenizer(path)
        self.max_bytes, self.used = max_bytes, 0
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.marks_ends = any(token.endswith("</w>") for token in vocabulary)
        self.is_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, i in vocabulary.items():
            self.is_edge[i] = token.endswith("</w>") if self.marks_ends else token.startswith("Ġ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without any special tokens added."""
        whole = [i for i, text in enumerate(texts) if OTHER_SPACE.search(text)]
        parts = [text.encode() for text in texts]
        for i in whole:
            parts[i] = b""
        words, bounds = cut_words(parts)
        found = words.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self.known]
        self.used += sum(map(len, new)) * 6 + OVERHEAD * len(new)
        if self.used > self.max_bytes:
            self.known.clear()
            new = distinct
            self.used = sum(map(len, new)) * 6 + OVERHEAD * len(new)
        self._learn(new)
        ids = pa.array([self.known[word] for word in distinct], pa.large_binary()).take(found.indices)
        _, offsets, data = ids.buffers()
        places = np.frombuffer(offsets, np.int64)[bounds].tolist() if len(ids) else [0] * len(bounds)
        joined = memoryview(data or b"")
        out = [bytes(joined[start:end]) for start, end in zip(places, places[1:])]
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
        return out

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(each.ids, "<u4").tobytes() for each in found]

    def _edges(self, word: str) -> int:
        """How many tokens with an edge mark the word has within a run of words; 0 if that isn't sure."""
        if not self.marks_ends:
            return int(len(word) > 1 and word[0] == " " and word[1] not in " \n")
        bare = word.strip(" \n")
        if bare.isalpha():
            return 1
        return 2 if bare[:-1].isalpha() and bare[-1] in ".,;:!?" else 0

    def _learn(self, words: list[str], run: int = 1000) -> None:
        counts = [self._edges(word) for word in words]
        together = [(word, n) for word, n in zip(words, counts) if n]
        alone = [word for word, n in zip(words, counts) if not n]
        joint = " " if self.marks_ends else ""
        for k in range(0, len(together), run):
            part, sizes = zip(*together[k:k + run])
            ids = np.array(self.tokenizer.encode(joint.join(part), add_special_tokens=False).ids, "<u4")
            edges, last = np.flatnonzero(self.is_edge[ids]), np.cumsum(sizes)
            if len(edges) != last[-1]:
                alone += part
                continue
            cuts = np.append(0, edges[last - 1] + 1) if self.marks_ends else np.append(edges, len(ids))
            data, cuts = ids.tobytes(), (4 * cuts).tolist()
            self.known.update(zip(part, map(data.__getitem__, map(slice, cuts, cuts[1:]))))
        self.known.update(zip(alone, self._ids(alone)))
