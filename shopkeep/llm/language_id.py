"""Language identification by a linear-chain conditional random field over words.

Every word gets a score for each language from its affixes, its character n-grams and the
lexicon of known words, all hashed to weights.  Learned transitions between neighbouring
words carry context, so that a word common to two languages goes with its surroundings
and a text may switch language.  Forward-backward gives the probability of each language at
each word; a text's language is the one with the highest mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.llm.pieces import byte_batches, release_kept
from shopkeep.llm.shingles import span_hashes, text_bytes, word_spans

UNKNOWN = "und"
WEIGHTS = 1 << 16
# Training uses at most so many documents, and of these so many segments of up to SEGMENT words.
TRAINING_DOCS, TRAINING_SEGMENTS, SEGMENT = 1500, 16_000, 16
# Of one language, training uses at most so many documents, and of one document so many characters.
TRAINING_DOCS_OF_LANGUAGE, TRAINING_CHARS = 999, 50_000
BLOCK_BYTES = 1 << 20

# Letters: a-z and A-Z, and all bytes of characters beyond ASCII.
_letters = np.zeros(256, dtype=bool)
_letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Words:
    """The words of some texts: for each the number of its distinct form, and features of the forms."""

    form: np.ndarray  # of each word
    first: np.ndarray  # position of each text's first word, and the end
    features: np.ndarray  # of all forms, one after the other
    feature_start: np.ndarray  # of each form
    feature_count: np.ndarray


def find_words(texts: pa.Array) -> Words:
    """Split texts into words and hash the features of each distinct one."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, np.zeros(len(offsets), dtype=np.int64), none, none, none)
    starts, ends = word_spans(data, offsets, _letters)
    hashes, at, form = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    # The forms, each between two marks, so that n-grams at the edges are its affixes.
    length = ends[at] - starts[at]
    begin = np.cumsum(length + 2) - (length + 2)
    marked = np.zeros(int((length + 2).sum()) + 3, dtype=np.uint64)
    inner = np.repeat(begin + 1 - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
    marked[inner] = data[np.repeat(starts[at] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))] + np.uint64(1)
    count = len(marked) - 3
    room = np.repeat(begin + length + 2, length + 2) - np.arange(count)  # bytes left in the form
    codes, grams = marked[:count].copy(), []
    for n in range(2, 5):
        codes = codes * np.uint64(257) + marked[n - 1 : n - 1 + count]
        hashed = ((codes + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        grams.append(np.where(room >= n, hashed.astype(np.int64), -1))
    whole = np.full(count, -1, dtype=np.int64)
    whole[begin] = (hashes >> np.uint64(48)).astype(np.int64)  # the word itself
    table = np.stack([whole, *grams], axis=1).ravel()
    owner = np.repeat(np.arange(len(length)), (length + 2) * 4)
    used = table >= 0
    feature_count = np.bincount(owner[used], minlength=len(length))
    return Words(form, np.searchsorted(starts, offsets), table[used], np.cumsum(feature_count) - feature_count, feature_count)


@dataclass
class LanguageModel:
    """Learned weights: ``weights`` by feature and language, ``transitions`` from language to language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        """The score of each language for each distinct word."""
        if not len(words.features):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        total = np.add.reduceat(self.weights[words.features], words.feature_start, axis=0)
        return total / np.sqrt(words.feature_count)[:, None]

    def word_odds(self, words: Words) -> np.ndarray:
        """The probability of each language at each word, given the whole text."""
        scores = self.scores(words)
        local = np.exp(scores - scores.max(axis=1, keepdims=True))[words.form] if len(scores) else scores
        return posterior(*forward_backward(local, words.first, np.exp(self.transitions - self.transitions.max())))


def posterior(forward: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """The probability of each state at each place."""
    odds = forward * behind
    return odds / odds.sum(axis=1, keepdims=True)


def forward_backward(local: np.ndarray, first: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How well each state at each place fits what precedes it (and itself), and what follows it.

    Many chains are handled at once.  ``local`` has the (positive) weight of each state at each place;
    chain i takes the places from ``first[i]`` up to ``first[i + 1]``; ``step`` weighs a state after another.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    longest = int(length[0]) if len(length) else 0
    alive = np.searchsorted(-length, -np.arange(longest), side="left")  # chains longer than each place
    forward, behind = np.empty_like(local), np.ones_like(local)
    for t in range(longest):
        here = start[: alive[t]] + t
        now = local[here] if t == 0 else (forward[here - 1] @ step) * local[here]
        forward[here] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        here = start[: alive[t]] + t
        now = (local[here] * behind[here]) @ step.T
        behind[here - 1] = now / now.sum(axis=1, keepdims=True)
    return forward, behind


def fit(texts: list[str], languages: list[str], rounds: int = 4, seed: int = 5) -> LanguageModel:
    """Train on texts of one language each.

    Segments of different texts are joined in random order, so that transitions are learned from text
    that switches language.  Steps follow the gradient of the likelihood, scaled for each weight by
    the steps it has had.
    """
    names = sorted(set(languages))
    k = len(names)
    model = LanguageModel(names, np.zeros((WEIGHTS, k), dtype=np.float32), np.zeros((k, k), dtype=np.float32))
    if k < 2:
        return model
    words = find_words(pa.array(texts, pa.large_string()))
    label_of_text = np.searchsorted(names, languages)
    labels = np.repeat(label_of_text, np.diff(words.first))
    # Segments are shorter at the end of a text.
    starts = np.concatenate([np.arange(a, b, SEGMENT) for a, b in zip(words.first[:-1], words.first[1:], strict=True)])
    ends = np.minimum(starts + SEGMENT, words.first[np.searchsorted(words.first, starts, side="right")])
    random = np.random.RandomState(seed)
    seen_weights, seen_steps = np.full_like(model.weights, 1e-3), np.full_like(model.transitions, 1e-3)
    for _ in range(rounds):
        chosen = random.permutation(_shared_out(random.permutation(len(starts)), labels[starts])[:TRAINING_SEGMENTS])
        for at in range(0, len(chosen), 3 * 256):
            part = chosen[at : at + 3 * 256]
            length = ends[part] - starts[part]
            upto = np.concatenate([[0], np.cumsum(length)])
            first = np.unique(np.append(upto[::3], upto[-1]))  # three segments make a chain
            places = np.repeat(starts[part] - upto[:-1], length) + np.arange(upto[-1])
            forms, local_form = np.unique(words.form[places], return_inverse=True)
            count = words.feature_count[forms]
            at = np.repeat(words.feature_start[forms] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            features = words.features[at]
            batch = Words(local_form, first, features, np.cumsum(count) - count, count)
            scores = model.scores(batch)
            local = np.exp(scores - scores.max(axis=1, keepdims=True))[batch.form]
            step = np.exp(model.transitions - model.transitions.max())
            forward, behind = forward_backward(local, batch.first, step)
            odds = posterior(forward, behind)
            truth = np.eye(k, dtype=np.float32)[labels[places]]
            by_form = np.zeros((len(forms), k), dtype=np.float32)
            np.add.at(by_form, batch.form, truth - odds)
            slope = np.zeros_like(model.weights)
            np.add.at(slope, features, np.repeat(by_form / np.sqrt(count)[:, None], count, axis=0))
            # The probability of each pair of languages at neighbouring words.
            here = np.delete(np.arange(len(places)), first[1:] - 1)
            joint = forward[here][:, :, None] * step * (local * behind)[here + 1][:, None, :]
            joint /= joint.sum(axis=(1, 2), keepdims=True)
            step_slope = truth[here].T @ truth[here + 1] - joint.sum(axis=0)
            seen_weights += slope**2
            seen_steps += step_slope**2
            model.weights += 0.5 * slope / np.sqrt(seen_weights)
            model.transitions += 0.2 * step_slope / np.sqrt(seen_steps)
    return model


def _shared_out(items: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``items`` reordered so that all labels take turns; ``labels`` has the label of each item."""
    own = labels[items]
    by_label = np.argsort(own, kind="stable")
    turn = np.empty(len(items), dtype=np.int64)
    turn[by_label] = np.arange(len(items)) - np.searchsorted(own[by_label], own[by_label])
    return items[np.argsort(turn, kind="stable")]


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model to a bounded sample of labelled documents, chosen by a hash of their text.

    The bounds are ``TRAINING_DOCS``, ``TRAINING_DOCS_OF_LANGUAGE`` and ``TRAINING_CHARS``.  Copies of a
    text count once, and languages take turns, so each has its share.  Rows without a language or text are
    ignored.  Under 1,000 documents of a language, Spark ranks them within each task before it moves them,
    so a language with most of the documents doesn't end up in one task.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).withColumn("hash", F.xxhash64("text"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    keys = rows.select("lang", "hash").distinct().withColumn("turn", turn).where(F.col("turn") <= TRAINING_DOCS_OF_LANGUAGE)
    chosen = keys.orderBy("turn", "hash", "lang").limit(TRAINING_DOCS).select("lang", "hash")
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("hash", "lang").agg(
        F.min(F.substring("text", 1, TRAINING_CHARS)).alias("text")).toPandas()
    sample = sample.sort_values(["hash", "lang"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify_batch(texts: pa.Array, model: LanguageModel) -> tuple[list[str], list[float], list[float]]:
    """The language of each text, and the mean over its words of the probability of it, and of each word's own best language."""
    names, scores, certainties = [], [], []
    for part in byte_batches(texts, BLOCK_BYTES):
        words = find_words(part)
        total, best_total = np.zeros((len(words.form) + 1, len(model.languages))), np.zeros(len(words.form) + 1)
        if len(words.form) and model.languages:
            odds = model.word_odds(words)
            np.cumsum(odds, axis=0, out=total[1:])
            np.cumsum(odds.max(axis=1), out=best_total[1:])
        length = np.diff(words.first)
        mean = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(length, 1)[:, None]
        known = pc.match_substring_regex(part, r"\pL").fill_null(False).to_numpy(zero_copy_only=False) & (length > 0)
        known &= bool(model.languages)
        best = mean.argmax(axis=1) if model.languages else np.zeros(len(part), dtype=int)
        names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        scores += [min(float(mean[i, best[i]]), 1.0) if known[i] else 0.0 for i in range(len(part))]
        certain = (best_total[words.first[1:]] - best_total[words.first[:-1]]) / np.maximum(length, 1)
        certainties += np.where(known, np.minimum(certain, 1.0), 0.0).tolist()
    return names, scores, certainties


def label_words(text: str, model: LanguageModel) -> list[str]:
    """The language of each word of one text."""
    return [model.languages[i] for i in model.word_odds(find_words(pa.array([text]))).argmax(axis=1)]


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "language") -> DataFrame:
    """Add struct column ``out_col`` (replacing one of that name) with ``name``, ``score`` and ``certainty`` (0 to 1) to all rows and columns of ``docs``.

    The whole text is read, and nothing else of a row.  A text in several
    languages has a low score, but a high certainty if each word's language is clear.  The name is ``und``, with both 0, if the text is null or has no letter,
    or if the model knows no language.
    """
    @F.arrow_udf("name string, score double, certainty double")
    def identify(texts: pa.Array) -> pa.Array:
        release_kept()
        names, scores, certainties = identify_batch(texts, model)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(certainties, pa.float64())],
            ["name", "score", "certainty"])

    return docs.withColumn(out_col, identify(F.col(text_col).cast("string")))
