"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a Python worker remembers, and the longest of them.
REMEMBERED = 1_200_000
LONGEST = 40
#: Words that are encoded as one text.
TOGETHER = 10_000
#: How byte-level vocabularies write a blank.
_BLANK = "\u0120"
#: Bytes of text that are encoded at a time, if no single text is longer.
SLICE_BYTES = 8 << 20

#: A blank that no word follows.  Such blanks can't be cut one by one.  (RE2's \s is ASCII only.)
_WIDE_GAP = r" (?:[\s\x0b\x1c-\x1f\x{85}\pZ]|$)"
_WORD_GAP = re.compile(r"(?= \S)")


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts word by word and remembers the words.

    The tokenizer splits a text before every blank that a word follows, and
    merges never cross such a split.  So a text's ids are those of its words in
    turn, and each distinct word needs the tokenizer once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.holds_blank = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.holds_blank[[i for token, i in vocabulary.items() if token.startswith(_BLANK)]] = True

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _after_blanks(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a blank before it.

        Many words are encoded as one text, in which only the first id of a word holds a blank.
        """
        out: list[bytes] = []
        for first in range(0, len(words), TOGETHER):
            part = words[first:first + TOGETHER]
            ids = array("I", self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids)
            starts = np.flatnonzero(self.holds_blank[np.frombuffer(ids, dtype=np.uint32)])
            if len(starts) == len(part):
                bounds, data = [*(4 * starts).tolist(), 4 * len(ids)], ids.tobytes()
                out += [data[a:b] for a, b in pairwise(bounds)]
            else:
                out += self._whole([" " + w for w in part])
        return out

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words that follow a blank.

        Frequent words come early, so a full memory stays as it is.  It starts over
        once most words are missing from it, as when the language changes.
        """
        missing = [w for w in words if w not in self.known]
        plain = [w for w in missing if w and not w[0].isspace()]
        gaps = [w for w in missing if not w or w[0].isspace()]
        new = dict(zip(plain + gaps, self._after_blanks(plain) + self._whole([" " + w for w in gaps])))
        ids = [new[w] if w in new else self.known[w] for w in words]
        if len(self.known) + len(new) > REMEMBERED and 2 * len(new) > len(words):
            self.known = {}
        if len(self.known) + len(new) <= REMEMBERED:
            self.known.update((w, x) for w, x in new.items() if len(w) <= LONGEST)
        return ids

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null is empty."""
        if not len(texts):
            return []
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy().copy()
        distinct = words.dictionary.to_pylist()
        # first words follow no blank, so they get codes of their own
        heads = np.concatenate([[0], ends[:-1]])
        first, codes[heads] = np.unique(codes[heads], return_inverse=True)
        codes[heads] += len(distinct)
        ids = self._words(distinct) + self._whole([distinct[i] for i in first])
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        pool = np.frombuffer(b"".join(ids), dtype="<u4")
        n = lengths[codes]
        after = np.cumsum(n)
        # the n-th id of the result lies in the pool at n plus its word's distance
        distance = (np.cumsum(lengths) - lengths)[codes] - (after - n)
        kind = np.int32 if max(after[-1], len(pool)) < 1 << 31 else np.int64
        source = np.repeat(distance.astype(kind), n)
        source += np.arange(len(source), dtype=kind)
        flat = memoryview(pool[source]).cast("B")
        bounds = 4 * np.concatenate([[0], after[ends - 1]])
        out = [bytes(flat[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        for i in np.flatnonzero(pc.match_substring_regex(texts, _WIDE_GAP).to_numpy(zero_copy_only=False)).tolist():
            out[i] = b"".join(self._gapped(_WORD_GAP.split(texts[i].as_py())))
        return out

    def _gapped(self, parts: list[str]) -> list[bytes]:
        rest = list(dict.fromkeys(x[1:] for x in parts[1:]))
        ids = dict(zip(rest, self._words(rest)))
        return [*self._whole(parts[:1]), *(ids[x[1:]] for x in parts[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(path)


def encoded_slices(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batches in slices of bounded size, each with the ids of its ``text``."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SLICE_BYTES, side="right")))
            part = batch.slice(first, last - first)
            yield part, encoder(path).encode(part.column("text"))
            first = last
