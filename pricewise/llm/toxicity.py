"""Toxicity by a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs that stand for letters become Latin letters, punctuation becomes
space.  Terms match where a word starts.  Hits inside an exception phrase do not
count.  The weights of the hits are summed, set against the length of the text,
and a logistic curve turns both figures into a score.

The lexicon starts from ``BASE_TERMS`` and is extended from labelled texts: word
beginnings that occur in toxic texts and hardly in others, chosen one by one by
how many toxic texts they explain that no chosen term does.  A term that ends in
``+`` only counts where a text repeats it, as toxic texts dwell on words that
others use in passing.  A term weighs the
logarithm of how much more often toxic texts hold it than others.  At most
``most_texts`` labelled texts of each label are used, the first by hash of their
key, so fitting costs the same for every corpus; scoring reads all texts whole.

Defined cases: a null or empty text has no hits; without labels of both kinds the
base terms and default weights are used; a text labelled both ways counts as toxic.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved
from pricewise.llm.words import small_batches

BASE_TERMS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
EXCEPTIONS = ("clown fish", "trash can", "trash bag", "trash bin", "loser bracket")
# Cyrillic and Greek letters, digits and signs that are used in place of Latin letters.
LOOK_ALIKES = str.maketrans("абвеёзіїјкмнопрстухуѕԁɡαεικνορτυχ013457@$!",
                            "abbeeeiijkmhonpctyxysdgaeiknoptuxoieastasi")
PUNCTUATION = str.maketrans(dict.fromkeys("\t\n\v\f\r\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’–—…", " "))
FOLDS = PUNCTUATION | LOOK_ALIKES
EXCLAMATION = re.compile(r"!+(?!\w)")  # elsewhere the sign stands for a letter
STEMS = (4, 5, 6, 7)
REPEATED = 3


def folded(text: str) -> str:
    """Words of look-alike-free small letters between marks of space, with one at either end."""
    return f" {EXCLAMATION.sub(' ', text.lower()).translate(FOLDS)} "


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases that excuse them, and the logistic curve."""

    terms: dict[str, float] = field(default_factory=lambda: dict.fromkeys(BASE_TERMS, 4.0))
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-3.0, 2.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for term in {term.removesuffix("+") for term in self.terms}:
            once = self.terms.get(term, 0.0)
            machine.add_word(f" {term}", (len(term), term, once, once + self.terms.get(f"{term}+", 0.0)))
        for phrase in self.exceptions:
            machine.add_word(f" {phrase} ", (len(phrase) + 1, "", 0.0, 0.0))
        machine.make_automaton()
        return machine


def figures(text: str, machine: ahocorasick.Automaton) -> tuple[float, float]:
    """Log of the summed weights of a text's hits, and log of that sum per hundred words."""
    text = folded(text)
    hits, excused = [], []
    for end, (length, *entry) in machine.iter(text):
        (hits if entry[0] else excused).append((end - length, end, tuple(entry)))
    counts = Counter(entry for start, end, entry in hits if not any(a <= start and end <= b for a, b, _ in excused))
    total = sum(n * (often if n >= REPEATED else once) for (_, once, often), n in counts.items())
    return np.log1p(total), np.log1p(100 * total / (text.count(" ") + 1))


def score(values: np.ndarray, curve: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(curve[0] + values @ np.array(curve[1:]), -40, 40)))


def text_terms(text: str) -> set[str]:
    """The words of a folded text and their beginnings, those that it repeats also with a ``+``."""
    counts = Counter()
    for word, n in Counter(re.findall(r"[^\W\d_]{3,40}", folded(text))).items():
        for term in {word, *(word[:size] for size in STEMS)}:
            counts[term] += n
    return counts.keys() | {f"{term}+" for term, n in counts.items() if n >= REPEATED}


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in small_batches(batches):
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            (toxic if label else clean).update(text_terms(text))
    terms = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
         pa.array([clean[t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])


def _held_terms(wanted: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {t: i for i, t in enumerate(wanted)}
        for batch in small_batches(batches):
            held = [[numbers[t] for t in text_terms(text) if t in numbers] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(held, pa.list_(pa.int32()))],
                                             names=["label", "held"])
    return run


def chosen_terms(labels: np.ndarray, held: list[list[int]], count: int) -> dict[int, float]:
    """Greedy cover of the toxic texts by terms that clean texts hardly hold, with the weight of each.

    What a term explains can only shrink as others are chosen, so only the term on top is counted anew.
    """
    texts = [set() for _ in range(count)]
    for i, terms in enumerate(held):
        for t in terms:
            texts[t].add(i)
    toxic = set(np.flatnonzero(labels).tolist())
    clean = [len(t - toxic) for t in texts]
    open_texts, chosen, least = set(toxic), {}, max(3, len(toxic) // 500)
    queue = [(20 * c - len(t & open_texts), i) for i, (t, c) in enumerate(zip(texts, clean))]
    heapq.heapify(queue)
    while queue and -queue[0][0] >= least:
        known, best = queue[0]
        now = 20 * clean[best] - len(texts[best] & open_texts)
        if now > known:
            heapq.heapreplace(queue, (now, best))
            continue
        heapq.heappop(queue)
        share = lambda hits, of: (hits + 0.5) / (of + 1)
        chosen[best] = float(np.log(share(len(texts[best]) - clean[best], len(toxic))
                                    / share(clean[best], len(labels) - len(toxic))))
        open_texts -= texts[best]
    return chosen


def fitted_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression on two figures, by gradient steps with a small ridge."""
    curve, inputs = np.zeros(3), np.column_stack([np.ones(len(values)), values])
    for _ in range(3000):
        error = score(values, tuple(curve)) - labels
        curve -= 0.3 * ((inputs * error[:, None]).mean(axis=0) + 1e-4 * np.array([0, 1, 1]) * curve)
    return tuple(curve.tolist())


def fit(documents: DataFrame, labels: DataFrame, key: str, text: str = "text", label: str = "toxic",
        most_texts: int = 4000) -> Lexicon:
    """A lexicon from documents that ``labels`` marks 0 or 1 under their ``key``.

    Work and driver memory are bounded by ``most_texts``.  The sample is chosen from the keys alone; only its own texts are
    read and shuffled.
    """
    rows = (labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
            .join(documents.select(F.col(key).alias("key")), "key", "left_semi"))
    sides = [rows.where(F.col("label") == side).orderBy(F.xxhash64("key"), "key").limit(most_texts) for side in (0, 1)]
    chosen = saved(sides[0].union(sides[1]), "toxicity-sample")
    sample = saved(documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
                   .join(F.broadcast(chosen), "key").groupBy("text").agg(F.max("label").alias("label")).repartition(8), "toxicity")
    counts = sample.mapInArrow(_term_counts, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    wanted = [r["term"] for r in counts.where("toxic >= 3 AND toxic > 20 * clean")
              .orderBy(F.desc("toxic"), F.desc(F.length("term")), "term").collect()]
    held = sample.mapInArrow(_held_terms(wanted), "label int, held array<int>").collect()
    labels = np.array([r["label"] for r in held])
    lexicon = Lexicon()
    if not len(labels) or labels.min() == labels.max():
        return lexicon
    for i, weight in chosen_terms(labels, [r["held"] for r in held], len(wanted)).items():
        lexicon.terms[wanted[i]] = weight
    hits = sample.mapInArrow(_figures(lexicon), "label int, hits double, density double").collect()
    values = np.array([(r["hits"], r["density"]) for r in hits])
    lexicon.curve = fitted_curve(values, np.array([r["label"] for r in hits]))
    return lexicon


def _figures(lexicon: Lexicon):
    """Replace the last column, the text, by its two figures."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = lexicon.automaton()
        for batch in small_batches(batches):
            values = np.array([figures(t.as_py() or "", machine) for t in batch["text"]]).reshape(-1, 2)
            kept = [i for i, name in enumerate(batch.schema.names) if name != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], pa.array(values[:, 0]), pa.array(values[:, 1])],
                                             names=[*[batch.schema.names[i] for i in kept], "hits", "density"])
    return run


def scored(documents: DataFrame, lexicon: Lexicon, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and its toxicity ``score`` from 0 to 1."""
    names = [f"kept_{i}" for i in range(len(keep))]
    given = documents.select(*[documents[c].alias(n) for c, n in zip(keep, names)], documents[text].alias("text"))
    schema = ", ".join(f"{n} {given.schema[n].dataType.simpleString()}" for n in names)
    bias, hits, density = lexicon.curve
    return given.mapInArrow(_figures(lexicon), f"{schema}, hits double, density double").select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)],
        (1 / (1 + F.exp(-(bias + hits * F.col("hits") + density * F.col("density"))))).alias("score"))
