"""Language identification as mixture inference.

A text may hold several languages.  Each of its words is taken as written in one of
them, and expectation-maximisation estimates what share of the words each language
has, from the words' character n-gram likelihoods.  Languages are then taken away
one at a time for as long as that raises the likelihood minus a penalty for each
language in the set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecast.llm.columns import add_columns
from tracecast.llm.ngrams import BUCKETS, bucket_of, count_grams, log_shares
from tracecast.llm.textscan import text_bytes, text_runs

UNDETERMINED = "und"
_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTER[0x80:] = np.arange(0x80, 0x100)


@dataclass(frozen=True)
class LanguageModel:
    """``log_p[bucket, i]``: log probability of an n-gram in language ``names[i]``."""

    names: list[str]
    log_p: np.ndarray


def _letter_grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The three bytes around each letter, anything but letters and text ends counting as a blank."""
    letter = np.zeros(len(data) + 2, dtype=np.uint32)
    letter[1:-1] = _LETTER[data]
    before, here, after = letter[:-2].copy(), letter[1:-1], letter[2:].copy()
    inner = bounds[1:-1]
    before[inner[inner < len(data)]] = 0
    after[inner[inner > 0] - 1] = 0
    return bucket_of(before << np.uint32(16) | here << np.uint32(8) | after), here != 0


def train_language_model(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from columns ``lang`` and ``text`` of all given rows; null languages are left out."""
    counts = count_grams(labelled.select(F.col("lang").alias("group"), "text"), _letter_grams)
    if not counts:
        return LanguageModel([], np.zeros((1, 0)))
    return LanguageModel(list(counts), np.stack([log_shares(c, smoothing) for c in counts.values()], axis=1))


def _shares(likelihood: np.ndarray, word_text: np.ndarray, starts: np.ndarray, share: np.ndarray, rounds: int):
    """EM for the language shares of each text, and the log likelihood they give."""
    n_words = np.diff(np.append(starts, len(word_text)))[:, None]
    for _ in range(rounds):
        joint = likelihood * share[word_text]
        total = joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint / total, starts, axis=0) / n_words
    total = (likelihood * share[word_text]).sum(axis=1)
    return share, np.add.reduceat(np.log(total), starts)


def infer_shares(log_likelihood: np.ndarray, word_text: np.ndarray, penalty: float, rounds: int = 8) -> np.ndarray:
    """Language shares of each text from its words' log likelihoods, one column a language.

    ``word_text`` numbers the texts from 0 without gaps, in order.  ``penalty`` times
    the logarithm of a text's word count is what each further language must gain.
    """
    top = log_likelihood.max(axis=1, keepdims=True)
    likelihood = np.maximum(np.exp(log_likelihood - top), 1e-30)
    starts = np.flatnonzero(np.diff(word_text, prepend=-1))
    n_texts, n_langs = len(starts), log_likelihood.shape[1]
    cost = penalty * np.log(np.diff(np.append(starts, len(word_text))) + 1)
    share, fit = _shares(likelihood, word_text, starts, np.full((n_texts, n_langs), 1 / n_langs), rounds)
    chosen = np.arange(n_texts)
    while len(chosen):
        own = share[chosen]
        kept = own > 0
        least = np.where(kept, own, np.inf).argmin(axis=1)
        kept[np.arange(len(chosen)), least] = False
        several = kept.any(axis=1)
        chosen, own, kept = chosen[several], own[several], kept[several]
        if not len(chosen):
            break
        tried = np.where(kept, np.maximum(own, 1e-6), 0)
        tried /= tried.sum(axis=1, keepdims=True)
        number = np.full(n_texts, -1)
        number[chosen] = np.arange(len(chosen))
        of_word = number[word_text]
        mine = of_word >= 0
        of_word = of_word[mine]
        tried, tried_fit = _shares(likelihood[mine], of_word, np.flatnonzero(np.diff(of_word, prepend=-1)), tried, rounds // 2)
        better = tried_fit + cost[chosen] >= fit[chosen]
        chosen = chosen[better]
        share[chosen], fit[chosen] = tried[better], tried_fit[better]
    return share


def _predict(column: pa.Array, model: LanguageModel, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each text's main language (-1: none), its share of the words and what it gains over chance."""
    best, score, gain = np.full(len(column), -1), np.zeros(len(column)), np.zeros(len(column))
    data, bounds = text_bytes(column)
    for lo, hi in text_runs(bounds) if model.names else ():
        own = bounds[lo : hi + 1] - bounds[lo]
        bucket, letter = _letter_grams(data[bounds[lo] : bounds[hi]], own)
        edge = np.zeros(len(letter) + 1, dtype=bool)
        edge[own] = True
        start = np.flatnonzero(letter & (~np.append(False, letter[:-1]) | edge[:-1]))
        end = np.flatnonzero(letter & (~np.append(letter[1:], False) | edge[1:])) + 1
        if not len(start):
            continue
        sums = np.zeros((len(letter) + 1, len(model.names)))
        np.cumsum(model.log_p[bucket], axis=0, out=sums[1:])
        text = np.searchsorted(own, start, side="right") - 1
        present, dense = np.unique(text, return_inverse=True)
        words = sums[end] - sums[start]
        share = infer_shares(words, dense, penalty)
        main, first = share.argmax(axis=1), np.flatnonzero(np.diff(dense, prepend=-1))
        best[lo + present], score[lo + present] = main, share.max(axis=1)
        likelihood = np.add.reduceat(words, first, axis=0)[np.arange(len(main)), main]
        gain[lo + present] = likelihood / np.add.reduceat(end - start, first) + np.log(BUCKETS)
    return best, score, gain


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 1.0, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``gain`` to every row, from its whole ``text`` alone.

    ``lang_pred`` is the language with the largest share of the text's words and
    ``score`` that share.  ``gain`` says how much likelier the text's n-grams are in that
    language than if all were equally likely (mean log ratio); below 0 it fits none.  A text that is null or has no letter is ``und`` with score
    and gain 0, and so is every text if the model has learned no language.  Equal shares go to
    the first language by name.  Columns with the names of the added ones are
    replaced, those in ``drop`` left out; all others and all repeated rows stay.
    """
    names = pa.array([*model.names, UNDETERMINED], pa.string())
    none = len(model.names)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        text = batch.column("text")
        best, score, gain = _predict(text, model, penalty)
        lettered = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        best = np.where(lettered & (best >= 0), best, none)
        return [names.take(pa.array(best)), pa.array(np.where(best < none, np.clip(score, 0, 1), 0.0)), pa.array(np.where(best < none, gain, 0.0))]

    return add_columns(docs, {"lang_pred": "string", "score": "double", "gain": "double"}, lambda: predict, drop)
