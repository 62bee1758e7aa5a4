"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to four bytes long.  A byte costs
-log2 of its share among the bytes seen after the longest context; a byte not seen
there pays for an escape to the next shorter context, and in the end one of 256
equal values.  Statistics are frozen after training, so a text's code length is a
sum over its bytes, and the language with the shortest code is predicted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.llm.dealing import evenly_dealt
from cadastra.llm.words import LOWER, MULTIPLIER, texts_of

ORDER = 4
#: Documents of each language that training looks at, at most about so many.
TRAINING_DOCS = 1_500
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_SLICE = 1 << 20


def grams(data: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` bytes that end at each position from ``ORDER`` on, as one number."""
    out = np.zeros(len(data) - ORDER, dtype=np.uint64)
    for back in range(length - 1, -1, -1):
        out = (out << np.uint64(8)) | data[ORDER - back:len(data) - back]
    return out


class Index:
    """Finds the row of a number in an array of distinct numbers, many at a time.

    A number lies in the first table whose slot for it was free when the tables
    were filled.
    """

    def __init__(self, keys: np.ndarray):
        self.tables, rows = [], np.arange(len(keys), dtype=np.int32)
        while len(rows):
            bits = max(4, int(len(rows)).bit_length() + 1)
            factor = np.uint64(MULTIPLIER + 2 * len(self.tables))
            slots = (keys[rows] * factor) >> np.uint64(64 - bits)
            table = np.full(1 << bits, -1, dtype=np.int32)
            table[slots] = rows
            self.tables.append((factor, np.uint64(64 - bits), table, np.where(table >= 0, keys[table], 0)))
            rows = rows[table[slots] != rows]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Row of each wanted number, -1 where there is none."""
        out, open_ = np.full(len(wanted), -1, dtype=np.int32), None
        for factor, shift, table, held in self.tables:
            part = wanted if open_ is None else wanted[open_]
            slots = (part * factor) >> shift
            rows = table[slots]
            hit = (held[slots] == part) & (rows >= 0)
            if open_ is None:
                out = np.where(hit, rows, -1)
                open_ = np.flatnonzero(~hit & (rows >= 0))
            else:
                out[open_[hit]] = rows[hit]
                open_ = open_[~hit & (rows >= 0)]
            if not len(open_):
                break
        return out


class Model(NamedTuple):
    """``costs[k]``: bits of a byte after k bytes, by language; ``escapes[k]``: bits to leave that context."""

    languages: list[str]
    grams: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]


def build_model(counts: dict[str, list[tuple[np.ndarray, np.ndarray]]]) -> Model:
    """From each language's distinct grams (sorted) and their counts, for each order."""
    languages = sorted(counts)
    model = Model(languages, [], [], [], [])
    lower, below = None, np.full((1, len(languages)), 8.0)
    for k in range(ORDER + 1):
        every = np.unique(np.concatenate([counts[x][k][0] for x in languages]))
        contexts = np.unique(every >> np.uint64(8))
        suffix = every & np.uint64((1 << 8 * k) - 1)
        costs = below[np.searchsorted(lower, suffix)] if k else np.repeat(below, len(every), axis=0)
        escapes = np.zeros((len(contexts), len(languages)))
        of = np.searchsorted(contexts, every >> np.uint64(8))
        for j, language in enumerate(languages):
            found, n = counts[language][k]
            at = np.searchsorted(every, found)
            total = np.bincount(of[at], weights=n, minlength=len(contexts))
            kinds = np.bincount(of[at], minlength=len(contexts))
            seen = total > 0
            escapes[seen, j] = -np.log2(kinds[seen] / (total + kinds)[seen])
            costs[:, j] += escapes[of, j]
            costs[at, j] = -np.log2(n / (total + kinds)[of[at]])
        for part, value in zip(model[1:], (every, costs.astype(np.float32), contexts, escapes.astype(np.float32))):
            part.append(value)
        lower, below = every, costs
    return model


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in lower case with blanks before each, and where each text begins."""
    gap = b" " * ORDER
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return LOWER[np.frombuffer(gap + gap.join(texts), dtype=np.uint8)], np.cumsum([ORDER, *(lengths[:-1] + ORDER)])


def _count(docs: pd.DataFrame) -> pd.DataFrame:
    data, _ = _joined([x.encode() for x in docs["text"]])
    out = []
    for k in range(ORDER + 1):
        found, n = np.unique(grams(data, k + 1), return_counts=True)
        out.append((docs["lang"].iloc[0], k, found.tobytes(), n.tobytes()))
    return pd.DataFrame(out, columns=["lang", "k", "grams", "counts"])


def train(labelled: DataFrame) -> Model:
    """Learn the languages of ``labelled`` from its ``text`` and non-null ``lang``.

    Of each language about ``TRAINING_DOCS`` whole documents take part, chosen by a
    hash of their text, or all if there are fewer.  Their statistics are a few MB
    for each language, whatever the corpus.
    """
    rows = labelled.filter("lang IS NOT NULL AND text <> ''").select("lang", "text")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], [], [], [], [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1 << 20, (TRAINING_DOCS << 20) // n))])
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")])
    counts: dict[str, list] = {}
    for lang, _, found, n in sorted(chosen.groupBy("lang").applyInPandas(
            _count, "lang string, k int, grams binary, counts binary").collect(), key=lambda r: r[:2]):
        counts.setdefault(lang, []).append((np.frombuffer(found, np.uint64), np.frombuffer(n, np.int64)))
    return build_model(counts)


def code_lengths(texts: list[bytes], model: Model, indexes) -> np.ndarray:
    """Bits of each whole text under each language."""
    data, starts = _joined(texts)
    ends = starts + np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    totals = np.zeros((len(texts), len(model.languages)))
    for begin in range(ORDER, len(data), _SLICE):
        part = data[begin - ORDER:begin + _SLICE]
        bits = np.zeros((len(part) - ORDER, len(model.languages)), dtype=np.float32)
        open_ = np.arange(len(bits))
        key = grams(part, ORDER + 1)
        for k in range(ORDER, -1, -1):
            rows = indexes[k][0].find(key)
            hit = rows >= 0
            bits[open_[hit]] += model.costs[k][rows[hit]]
            open_, key = open_[~hit], key[~hit]
            if not len(open_):
                break
            left = indexes[k][1].find(key >> np.uint64(8))
            known = left >= 0
            bits[open_[known]] += model.escapes[k][left[known]]
            key = key & np.uint64((1 << 8 * k) - 1)
        else:
            bits[open_] += 8
        first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(starts, begin + len(bits))
        if first < last:
            sums = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits, axis=0, dtype=np.float64)])
            inside = np.clip(np.stack([starts[first:last], ends[first:last]]) - begin, 0, len(bits))
            totals[first:last] += sums[inside[1]] - sums[inside[0]]
    return totals


def predict_language(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``score`` is the probability of the predicted language if all were equally
    likely beforehand; equal code lengths go to the first name.  Texts that are null
    or have no letter are ``und`` with score 0, as is every text without a
    trained language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches):
        model = shared.value
        indexes = [(Index(a), Index(b)) for a, b in zip(model.grams, model.contexts)]
        for batch in batches:
            texts = texts_of(batch.column("text"))
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model.languages:
                lettered = np.array([x is not None and _LETTER.search(x) is not None for x in batch.column("text").to_pylist()], dtype=bool)
                bits = code_lengths(texts, model, indexes)
                best = np.argmin(bits, axis=1)
                scores = np.where(lettered, 1 / np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1), 0)
                names = [model.languages[i] if known else UNKNOWN for i, known in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return evenly_dealt(docs.select("doc_id", "text")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
