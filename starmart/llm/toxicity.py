"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is.  Each sentence gets a probability
from its words, and the document's score is their noisy-or, ``1 - prod(1 - p)``.
Only document labels are needed to train the word weights, yet the trained model
says which sentences made a document toxic.

The weights are fitted on at most ``MAX_TRAINING_DOCUMENTS`` labelled documents,
chosen by a hash of their id; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import LETTERS, Words, slices, utf8, words

MAX_TRAINING_DOCUMENTS = 20_000
MIN_DOCUMENTS = 5  # a word must occur in so many training documents
MIN_DEVIATIONS = 4.0  # and in toxic ones more often than chance, by so many standard deviations
EPOCHS = 20
MIN_STEPS = 600  # small samples are gone through more often
_BATCH = 256
_ENDS_SENTENCE = np.isin(np.arange(256), np.frombuffer(b".!?\n", dtype=np.uint8))


@dataclass
class Model:
    """Log-odds of a sentence: ``bias`` plus the ``weights`` of its words' ``hashes``."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def word_weights(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.weights[at], 0.0)


def _short(found: Words) -> np.ndarray:
    return (found.hash >> np.uint64(32)).astype(np.uint32)


def _sentences(data: np.ndarray, found: Words) -> np.ndarray:
    """The index of each sentence's first word; sentences end at ``. ! ?`` or a line's end."""
    ended = np.cumsum(_ENDS_SENTENCE[data])
    new = np.ones(len(found.start), dtype=bool)
    new[1:] = (ended[found.start[1:]] > ended[found.start[:-1]]) | (found.row[1:] != found.row[:-1])
    return np.flatnonzero(new)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        found = words(data, offsets, LETTERS)
        hashes, firsts = _short(found), _sentences(data, found)
        rows = []
        for a, b in zip(found.first, found.first[1:]):
            lo, hi = np.searchsorted(firsts, [a, b])
            rows.append((hashes[a:b].tobytes(), (firsts[lo:hi] - a).astype(np.uint32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), *(pa.array(x, pa.binary()) for x in zip(*rows))],
            names=["toxic", "words", "sentences"])


def _telling_words(hashes: list[np.ndarray], toxic: np.ndarray, share: float) -> np.ndarray:
    """The sorted words that toxic documents have more often than chance explains."""
    if not hashes:
        return np.zeros(0, dtype=np.uint32)
    once = [np.unique(h) for h in hashes]
    known, place = np.unique(np.concatenate(once), return_inverse=True)
    documents = np.bincount(place, minlength=len(known))
    bad = np.bincount(place, np.repeat(toxic, [len(h) for h in once]), len(known))
    deviations = (bad - documents * share) / np.sqrt(documents * share * (1 - share))
    return known[(documents >= MIN_DOCUMENTS) & (deviations >= MIN_DEVIATIONS)]


def fit(hashes: list[np.ndarray], sentences: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Fit by gradient steps on the documents' noisy-or likelihood.

    ``sentences`` holds the index of each sentence's first word.  Without any
    words, the model knows only the share of toxic documents.
    """
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 0.999))
    # Copies say nothing new; a copied document would make all its words look telling.
    chosen = sorted({(h.tobytes(), int(t)): k for k, (h, t) in enumerate(zip(hashes, toxic))}.values())
    hashes, sentences, toxic = [hashes[k] for k in chosen], [sentences[k] for k in chosen], toxic[chosen]
    known = _telling_words(hashes, toxic, share)
    full = [k for k, h in enumerate(hashes) if len(h)]
    if not len(known) or not full:
        return Model(known[:0], np.zeros(0), float(np.log(share / (1 - share))))
    # One weight past the end stands for all other words and stays 0.
    index = []
    for h in hashes:
        at = np.minimum(np.searchsorted(known, h), len(known) - 1)
        index.append(np.where(known[at] == h, at, len(known)))
    mean_sentences = np.mean([len(sentences[k]) for k in full])
    weights, bias = np.zeros(len(known) + 1), float(np.log(-np.log1p(-share) / mean_sentences))
    squares, bias_squares = np.full(len(weights), 1e-6), 1e-6
    order = np.random.default_rng(7)
    epochs = max(EPOCHS, MIN_STEPS * _BATCH // len(full))
    for epoch in range(epochs):
        rate = 0.3 / (1 + 7 * epoch / epochs)
        shuffled = order.permutation(full)
        for start in range(0, len(shuffled), _BATCH):
            chosen = shuffled[start:start + _BATCH]
            terms = np.concatenate([index[k] for k in chosen])
            word_base = np.cumsum([0, *(len(index[k]) for k in chosen[:-1])])
            firsts = np.concatenate([sentences[k] + b for k, b in zip(chosen, word_base)]).astype(np.int64)
            counts = np.array([len(sentences[k]) for k in chosen])
            document_base = np.cumsum([0, *counts[:-1]])
            odds = np.add.reduceat(weights[terms], firsts) + bias
            clean = np.add.reduceat(np.logaddexp(0, odds), document_base)  # -log of "no sentence is toxic"
            # Derivative of the loss by a sentence's log-odds: p for a clean document, less if toxic.
            pull = np.where(toxic[chosen] > 0, -1 / np.expm1(np.clip(clean, 1e-6, 500)), 1.0)
            slope = np.repeat(pull, counts) / (1 + np.exp(-np.clip(odds, -500, 500)))
            lengths = np.diff(np.append(firsts, len(terms)))
            step = np.bincount(terms, np.repeat(slope, lengths), len(weights)) / len(chosen) + 1e-5 * weights
            squares += step ** 2
            weights -= rate * step / np.sqrt(squares)
            weights[-1] = 0
            bias_step = slope.sum() / len(chosen)
            bias_squares += bias_step ** 2
            bias -= rate * bias_step / np.sqrt(bias_squares)
    return Model(known, weights[:-1], bias)


def train(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> Model:
    """Fit the model on ``labels`` (doc_id, toxic); rows without a label are left out."""
    sample = (labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id", F.lit(11)), "doc_id").limit(max_documents))
    # At most max_documents small rows, so the texts stay where they are.
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = chosen.mapInArrow(_features, "toxic int, words binary, sentences binary").collect()
    return fit([np.frombuffer(r["words"], dtype=np.uint32) for r in rows],
               [np.frombuffer(r["sentences"], dtype=np.uint32).astype(np.int64) for r in rows],
               np.array([r["toxic"] for r in rows], dtype=np.int64))


def _scorer(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            found = words(data, offsets, LETTERS)
            firsts = _sentences(data, found)
            # A text without words counts as one sentence of unknown words.
            scores = np.full(batch.num_rows, 1 / (1 + np.exp(-model.bias)))
            offending: list[list[str]] = [[] for _ in range(batch.num_rows)]
            if len(firsts):
                odds = np.add.reduceat(model.word_weights(_short(found)), firsts) + model.bias
                rows = found.row[firsts]
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                scores[rows[starts]] = -np.expm1(-np.add.reduceat(np.logaddexp(0, odds), starts))
                last = np.append(firsts[1:], len(found.start)) - 1
                for k in np.flatnonzero(odds >= 0):
                    sentence = data[found.start[firsts[k]]:found.end[last[k]]].tobytes()
                    offending[rows[k]].append(sentence.decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.clip(scores, 0, 1)), pa.array(offending, pa.list_(pa.string()))],
                names=["doc_id", "score", "toxic_sentences"])
    return run


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score, toxic_sentences) for every row; scores lie between 0 and 1.

    ``toxic_sentences`` are those more likely toxic than not.  A null text is empty.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scorer(model), "doc_id bigint, score double, toxic_sentences array<string>")
