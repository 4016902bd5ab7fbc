"""Toxic spans and document scores from a linear-chain conditional random field.

The chain tags every word of a sentence as toxic or not.  Labels exist for whole
documents only, so the words to learn from are labelled by association: a word
counts as toxic if it, or its beginning, occurs in several toxic training documents
and almost never in clean ones.  The beginnings let the tagger recognise inflected
forms that it has not met.

Scoring runs the forward-backward algorithm over each sentence.  The marginal
probability that a word is toxic gives the offending spans, and the highest marginal
of a document is its score.  Sentences of unknown words all look alike to the chain, so
their marginals are worked out once for every length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"\w+|[.!?\n]+")
#: Signs that end a sentence.
ENDS = frozenset(".!?\n")
#: Longest sequence that is tagged at once; longer sentences are cut into several.
LONGEST = 64
#: Lengths of word beginnings that are features besides the whole word.
BEGINNINGS = (4, 5, 6)


def features(word: str) -> list[str]:
    return ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) > n)]


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the toxic state, and of each pair of neighbouring states.

    ``scores`` (sequence, place) are log odds of the toxic state, ``moves`` (2, 2) the
    log weights of transitions.  Places beyond a sequence's length come out as 0.
    """
    n, width = scores.shape
    local = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=2)
    step = np.exp(moves)
    ahead, back = np.empty((n, width, 2)), np.ones((n, width, 2))
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, width):
        x = ahead[:, t - 1] @ step * local[:, t]
        ahead[:, t] = x / x.sum(1, keepdims=True)
    for t in range(width - 2, -1, -1):
        x = (back[:, t + 1] * local[:, t + 1]) @ step.T
        back[:, t] = np.where((t + 1 < lengths)[:, None], x / x.sum(1, keepdims=True), 1.0)
    inside = np.arange(width) < lengths[:, None]
    both = ahead * back
    toxic = np.where(inside, both[:, :, 1] / both.sum(2), 0.0)
    pairs = ahead[:, :-1, :, None] * step * (local[:, 1:] * back[:, 1:])[:, :, None, :]
    pairs *= inside[:, 1:, None, None] / pairs.sum((2, 3), keepdims=True)
    return toxic, pairs.sum((0, 1))


@dataclass
class Tagger:
    """A trained chain: weights by feature, the score of unknown words and the transitions."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray

    def __post_init__(self) -> None:
        self.starts = {f.removeprefix("=")[: BEGINNINGS[0]] for f in self.weights}
        lengths = np.arange(1, LONGEST + 1)
        toxic, _ = marginals(np.full((LONGEST, LONGEST), self.bias), lengths, self.moves)
        #: The highest marginal of each number of unknown words; without words, that of one.
        self.unknown = [float(toxic[0, 0]), *toxic.max(1).tolist()]

    def score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def plain(self, lengths: Iterable[int]) -> float:
        """The highest marginal in sentences of so many unknown words."""
        cut = {n for length in lengths for n in (min(length, LONGEST), length % LONGEST) if n}
        return max((self.unknown[n] for n in cut), default=self.unknown[0])

    def tag(self, text: str, threshold: float = 0.5) -> tuple[float, list[tuple[int, int, float]]]:
        """The highest marginal, and (start, end, marginal) of words that reach ``threshold``."""
        lowered = text.lower()
        if len(lowered) != len(text):  # keep offsets where a capital has several small letters
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        words = WORD.findall(lowered)
        if self.starts.isdisjoint([w[: BEGINNINGS[0]] for w in words]):
            ends = [-1, *(i for i, w in enumerate(words) if w[0] in ENDS), len(words)]
            highest = self.plain({b - a - 1 for a, b in zip(ends, ends[1:], strict=False)})
            if highest < threshold:
                return highest, []
        rows: list[list[tuple[int, int, float]]] = [[]]
        for m in WORD.finditer(lowered):
            if m.group()[0] in ENDS:
                rows.append([])
                continue
            if len(rows[-1]) == LONGEST:
                rows.append([])
            rows[-1].append((m.start(), m.end(), self.score(m.group())))
        rows = [r for r in rows if r]
        known = [r for r in rows if any(s != self.bias for _, _, s in r)]
        highest = self.plain([len(r) for r in rows if all(s == self.bias for _, _, s in r)]) if len(known) < len(rows) else 0.0
        if highest < threshold:
            rows = known
        if not rows:
            return highest or self.unknown[0], []
        lengths = np.array([len(r) for r in rows])
        scores = np.full((len(rows), lengths.max()), self.bias)
        for i, r in enumerate(rows):
            scores[i, : len(r)] = [s for _, _, s in r]
        toxic, _ = marginals(scores, lengths, self.moves)
        found = [(a, b, float(toxic[i, j])) for i, r in enumerate(rows) for j, (a, b, _) in enumerate(r) if toxic[i, j] >= threshold]
        return max(float(toxic.max()), highest), found


def without_copies(texts: Iterable[str], labels: Iterable[int]) -> Iterator[tuple[str, int]]:
    """Leave out texts that share one of three lowest word-triple hashes with an earlier one.

    Words that are rare but repeated by near copies would else pass for evidence.
    """
    seen: set[tuple[int, int]] = set()
    for text, label in zip(texts, labels, strict=True):
        words = (text or "").lower().split()
        codes = np.array([crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(len(words) - 2, 1))], np.uint64)
        keys = {(k, int(((codes * np.uint64(m)) % np.uint64(4294967291)).min())) for k, m in enumerate((1, 40503, 2654435))}
        if seen.isdisjoint(keys):
            yield text, label
        seen |= keys


def marked_features(toxic: list[set[str]], clean: list[set[str]], purity: float, chance: float) -> list[str]:
    """Features whose share among clean texts is at most ``purity`` of that among toxic ones.

    A feature must be in so many toxic texts that fewer than ``chance`` features would
    be expected there if labels were dealt at random.
    """
    seen = Counter(f for words in toxic for f in {f for w in words for f in features(w)})
    share = len(toxic) / max(len(toxic) + len(clean), 1)
    least = np.log(max(len(seen), 1) / chance) / -np.log(min(max(share, 1e-9), 0.9))
    often = {f: n for f, n in seen.items() if n >= least}
    other = Counter(f for words in clean for f in {f for w in words for f in features(w) if f in often})
    return sorted(f for f, n in often.items() if other[f] / max(len(clean), 1) <= purity * n / len(toxic))


def fit(texts: Iterable[str], toxic: Iterable[int], purity: float = 0.02, chance: float = 0.1, most: int = 2000, rounds: int = 60) -> Tagger:
    """Train a tagger on texts whose document labels are known.

    See ``marked_features`` for ``purity`` and ``chance``.  At most ``most`` sentences
    with marked words are learned from, evenly spread, and as many without.  If no
    word is marked, the tagger finds nothing.
    """
    labelled = [(label, [regex.findall(r"\w+", s) for s in regex.split(r"[.!?\n]+", (text or "").lower())]) for text, label in without_copies(texts, toxic)]
    words = {k: [{w for line in lines for w in line} for label, lines in labelled if label == k] for k in (0, 1)}
    marked = marked_features(words[1], words[0], purity, chance)
    sentences = [line[i : i + LONGEST] for _, lines in labelled for line in lines for i in range(0, len(line), LONGEST)]
    place = {f: i for i, f in enumerate(marked)}
    known = [[[place[f] for f in features(w) if f in place] for w in s] for s in sentences]
    hits = [i for i, s in enumerate(known) if any(s)]
    if not hits:
        return Tagger({}, -8.0, np.zeros((2, 2)))
    plain = [i for i, s in enumerate(known) if not any(s)]
    chosen = [i for group in (hits, plain) for i in group[:: 1 + len(group) // most]]
    lengths = np.array([len(known[i]) for i in chosen])
    at = np.array([(r, t, f) for r, i in enumerate(chosen) for t, fs in enumerate(known[i]) for f in fs])
    truth = np.zeros((len(chosen), lengths.max()))
    truth[at[:, 0], at[:, 1]] = 1
    inside = np.arange(truth.shape[1]) < lengths[:, None]
    now, after = truth[:, :-1][inside[:, 1:]].astype(int), truth[:, 1:][inside[:, 1:]].astype(int)
    moved = np.bincount(now * 2 + after, minlength=4).reshape(2, 2)
    # Adam on the regularised log-likelihood: feature weights, bias and transitions.
    theta, mean, square = np.zeros(len(marked) + 5), 0.0, 0.0
    theta[len(marked)] = -3.0
    for k in range(1, rounds + 1):
        scores = np.full(truth.shape, theta[len(marked)])
        np.add.at(scores, (at[:, 0], at[:, 1]), theta[at[:, 2]])
        guess, pairs = marginals(scores, lengths, theta[-4:].reshape(2, 2))
        error = truth - guess
        slope = np.concatenate([np.bincount(at[:, 2], error[at[:, 0], at[:, 1]], len(marked)), [error[inside].sum()], (moved - pairs).ravel()]) - 0.01 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.15 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return Tagger(dict(zip(marked, theta.tolist(), strict=False)), float(theta[len(marked)]), theta[-4:].reshape(2, 2))


def fit_tagger(docs: DataFrame, labels: DataFrame, sample: int = 1500, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Tagger:
    """Train on at most ``sample`` toxic and ``sample`` clean documents of ``labels``.

    The documents are chosen by a hash of their ids, so the choice doesn't depend on
    the order of rows.  Null labels and texts teach nothing.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    order = F.xxhash64("id")
    chosen = [known.where(F.col("label") == k).orderBy(order, "id").limit(sample) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("id", "text", "label").orderBy("id", "text", "label").toPandas()
    return fit(rows["text"], rows["label"])


def score_toxicity(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Toxicity of every text: the id column, ``score`` (0 to 1) and ``spans``, one row per input row.

    ``spans`` is an array of ``start``, ``end`` (code points, end exclusive) and
    ``score`` for words whose marginal reaches ``threshold``.  A null or empty text has
    the score of an unknown word and no spans.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], []
            for text in batch.column(1):
                score, found = tagger.tag(text.as_py(), threshold)
                scores.append(score)
                spans.append([{"start": a, "end": b, "score": s} for a, b, s in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)], [id_col, "score", "spans"])

    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double, spans array<struct<start:int,end:int,score:double>>")
