"""Quality rules: text statistics and a target-likeness score for every document.

The score is the log-likelihood ratio of a text's hashed character n-grams under
two multinomials, one counted over trusted texts and one over the whole corpus,
divided by the number of n-grams.  One threshold decides on every document, so
equal texts always get equal verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecast.llm.columns import add_columns
from tracecast.llm.ngrams import bucket_of, count_grams, log_shares, per_text
from tracecast.llm.textscan import WordScanner, byte_class, text_bytes, text_runs, unspaced_scanner, window_hashes

GRAM_BYTES = 4
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """``log_ratio[bucket]``: how much likelier an n-gram is in trusted texts than in the corpus."""

    log_ratio: np.ndarray


def _byte_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every ``GRAM_BYTES`` consecutive bytes inside one text, at their first byte."""
    code = np.zeros(len(data) + GRAM_BYTES, dtype=np.uint32)
    padded = np.append(data, np.zeros(GRAM_BYTES, dtype=np.uint8)).astype(np.uint32)
    for k in range(GRAM_BYTES):
        code[: len(data)] |= padded[k : k + len(data)] << np.uint32(8 * k)
    whole = np.ones(len(data), dtype=bool)
    for k in range(1, GRAM_BYTES):
        last = bounds[1:] - k
        whole[last[last >= bounds[:-1]]] = False
    return bucket_of(code[: len(data)]), whole


def train_quality_model(texts: DataFrame, smoothing: float = 1.0) -> QualityModel:
    """Learn from columns ``text`` and ``trusted`` (boolean; null counts as false) of all rows.

    Without any trusted text, or with nothing but trusted ones, every ratio is 0.
    """
    group = F.when(F.col("trusted"), "trusted").otherwise("other")
    counts = count_grams(texts.select(group.alias("group"), "text"), _byte_grams)
    nothing = np.zeros_like(next(iter(counts.values()))) if counts else np.zeros(1)
    trusted = counts.get("trusted", nothing)
    corpus = trusted + counts.get("other", nothing)
    if not trusted.any():
        return QualityModel(np.zeros(len(corpus)))
    return QualityModel(log_shares(trusted, smoothing) - log_shares(corpus, smoothing))


def _repeated_words(words, n_texts: int) -> np.ndarray:
    """Words of each text inside a three-word window that the text has at least twice."""
    hashes, first = window_hashes(words, 3)
    key = hashes ^ (words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.hash), dtype=bool)
    for k in range(3):
        covered[first[again] + k] = True
    return np.bincount(words.text[covered], minlength=n_texts)


def _repeated_lines(lines, has_word: np.ndarray, n_texts: int) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    text, key = lines.text[has_word], lines.hash[has_word]
    order = np.lexsort((key, text))
    again = (text[order][1:] == text[order][:-1]) & (key[order][1:] == key[order][:-1])
    return np.bincount(text[order][1:][again], minlength=n_texts)


class _Measure:
    """Statistics and scores of Arrow text columns; made once a task."""

    def __init__(self, model: QualityModel):
        self.model = model
        self.words = unspaced_scanner()
        self.lines = WordScanner(~byte_class((0x0A, 0x0A)), fold_case=False)
        self.symbol = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
        self.in_word = self.words.is_word & ((np.arange(256) & 0xC0) != 0x80)

    def __call__(self, column: pa.Array) -> dict[str, np.ndarray]:
        out = {name: np.zeros(len(column), dtype=np.int64) for name in STATISTICS} | {"score": np.zeros(len(column))}
        data, bounds = text_bytes(column)
        for lo, hi in text_runs(bounds):
            run, own, n = data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo], hi - lo
            if not len(run):
                continue
            words, lines = self.words.scan(run, own), self.lines.scan(run, own)
            chars = self.in_word[run]
            so_far = np.append(0, np.cumsum(chars))
            bucket, whole = _byte_grams(run, own)
            ratio = per_text(np.where(whole, self.model.log_ratio[bucket % len(self.model.log_ratio)], 0.0), own)
            found = {
                "n_words": np.bincount(words.text, minlength=n),
                "word_chars": per_text(chars, own),
                "n_symbols": per_text(self.symbol[run], own),
                "n_dup_lines": _repeated_lines(lines, so_far[lines.end] > so_far[lines.start], n),
                "n_repeat_words": _repeated_words(words, n),
                "score": ratio / np.maximum(per_text(whole, own), 1),
            }
            for name, values in found.items():
                out[name][lo:hi] = values
        return out


def measure_quality(docs: DataFrame, model: QualityModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add text statistics and the length-normalised ``score`` to every row, from its whole ``text``.

    Words are separated by blanks, tabs and line ends.  ``word_chars`` counts the
    characters in words, ``n_symbols`` characters such as ``#`` and ``|``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words in three-word windows that occur twice or more.
    Null and empty texts have zeros throughout.  Columns with the names of the added
    ones are replaced, those in ``drop`` left out; all others and all repeated rows stay.
    """
    added = {name: "bigint" for name in STATISTICS} | {"score": "double"}

    def start():
        measure = _Measure(model)
        return lambda batch: [pa.array(values) for values in measure(batch.column("text")).values()]

    return add_columns(docs, added, start, drop)


def choose_threshold(scored: DataFrame, step: float = 0.01, span: float = 20.0) -> float:
    """The score that best tells ``good`` rows (boolean) from the others, both classes weighing the same.

    Scores are counted in steps of ``step`` within ``-span .. span``, so the result
    doesn't depend on how the rows are dealt out.  Of equally good cuts the middle one
    is taken.  If a class is missing, everything passes.
    """
    half = round(span / step)
    bins = F.greatest(F.least(F.floor(F.col("score") / step), F.lit(half)), F.lit(-half)).cast("int")
    counts = scored.where("good is not null").groupBy(bins.alias("bin"), "good").count().collect()
    below = {True: np.zeros(2 * half + 2), False: np.zeros(2 * half + 2)}
    for row in counts:
        below[row["good"]][row["bin"] + half + 1] += row["count"]
    below = {good: np.cumsum(n) for good, n in below.items()}
    if not below[True][-1] or not below[False][-1]:
        return -span - step
    gain = below[False] / below[False][-1] - below[True] / below[True][-1]
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    run = best[: np.argmax(np.append(np.diff(best) > 1, True)) + 1]
    return float((run[len(run) // 2] - half) * step)


def base_failed():
    """Too short, or more than half of the words repeat: no score can save such a text."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
