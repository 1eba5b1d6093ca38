"""Scores texts for toxicity by a lexicon learned from labels, misspellings included.

The lexicon holds words, and word beginnings that take many endings, which mark toxic texts. It is a trie, and words are
read by the Levenshtein automaton intersected with it, so that a long term is also found with one letter wrong, missing
or too many. A window of words around each find tells quotation from abuse. A logistic model turns both into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickstream.llm.shared import read, saved, slices

#: Most labelled rows that a model is fitted on, about. Rows beyond it are left out by a hash.
MOST_LABELLED = 20_000
#: Evidence (a log-likelihood ratio) and share of toxic texts that a lexicon entry needs.
LEAST_EVIDENCE, LEAST_SHARE = 30.0, 0.8
#: Letters from which a word beginning may be an entry, and up to which.
BEGINNINGS = range(4, 9)
#: Terms of at least so many letters are also found with one mistake, which then counts in part.
LEAST_FUZZY, MISTAKE = 5, 0.6
#: Texts are near copies if this share of the minima of their words' hashes agree. Those that agree in a whole band of
#: minima are compared: at a similarity of 0.85 that happens with a probability of 99.4 %.
MINIMA, BAND, LEAST_ALIKE = 128, 8, 0.75
#: Words on each side of a find in which a quotation around it must begin and end.
WINDOW = 8
#: Opening quotation marks, and what closes each.
QUOTATION_MARKS = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«", "‘": "’", "'": "'"}
#: Words that begin with an apostrophe, which opens nothing.
ELISIONS = {"tis", "twas", "twere", "em", "cause", "til", "till", "bout", "round", "n"}
#: A worker forgets the words it has met when they are so many.
MOST_KEPT = 500_000

_LETTERS = re.compile(r"[^\W\d_]+")
#: Two runs of letters with a single digit or symbol between, which may stand for a letter or be one too many.
_BROKEN = re.compile(r"(?<![^\W\d_])(?=([^\W\d_]+(?:[^\w\s]|[\d_])[^\W\d_]+))")


def spellings(text: str) -> list[str]:
    """What may be a term in a text: its runs of letters, and those that one digit or symbol parts, as a whole."""
    return _LETTERS.findall(text) + _BROKEN.findall(text)


def quotations(words: list[str]) -> list[tuple[int, int]]:
    """The first and last word of every quotation whose opening mark has a closing one.

    An apostrophe that ends a word in s, with no punctuation, is read as a plural's, not as a closing mark.
    """
    found, opened = [], {}
    for at, word in enumerate(words):
        start, end = word.lstrip("([{"), word.rstrip(".,;:!?)]}…")
        if start[:1] in QUOTATION_MARKS and start.strip("'‘’.,;:!?") not in ELISIONS:
            opened[start[0]] = at
        plural = end == word and end[-2:] in ("s'", "s’")
        for mark in [m for m in opened if end and end[-1] in QUOTATION_MARKS[m] and not plural]:
            if opened[mark] < at or len(start) > 1:
                found.append((opened.pop(mark), at))
    return found


class LexiconAutomaton:
    """The trie of a lexicon read with at most one mistake, made deterministic as words are read.

    ``entries`` gives each term's weight; a term that ends in ``*`` is a beginning, and takes any ending.
    """

    def __init__(self, entries: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, tuple[float, bool]] = {}  # weight of the term that ends here; may it hold a mistake?
        self.stems: dict[int, float] = {}
        for term, weight in entries.items():
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            if term.endswith("*"):
                self.stems[node] = weight
            else:
                self.terms[node] = (weight, len(term) >= LEAST_FUZZY)
        self.numbers: dict[tuple[frozenset[tuple[int, int]], float], int] = {}
        self.states: list[tuple[frozenset[tuple[int, int]], float]] = []
        self.moves: list[dict[str, int]] = []
        self.weights: list[float] = []
        self._number(frozenset({(0, 0)}), 0.0)

    def _number(self, places: frozenset[tuple[int, int]], stem: float) -> int:
        """The number of a state: places (node, mistakes) reached, and the weight of a beginning already read."""
        places = places | {(child, 1) for node, wrong in places if not wrong for child in self.children[node].values()}
        stem = max([stem, *(self.stems.get(node, 0.0) for node, wrong in places if not wrong)])
        state = (frozenset(places), stem)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [(self.terms[node], wrong) for node, wrong in places if node in self.terms]
            found = [weight * (MISTAKE if wrong else 1) for (weight, fuzzy), wrong in ends if fuzzy or not wrong]
            self.weights.append(max([stem, *found]))
        return self.numbers[state]

    def _move(self, at: int, letter: str) -> int:
        places, stem = self.states[at]
        after = set()
        for node, wrong in places:
            if letter in self.children[node]:
                after.add((self.children[node][letter], wrong))
            if not wrong:
                after.add((node, 1))  # a letter too many
                after |= {(child, 1) for child in self.children[node].values()}  # a wrong letter
        self.moves[at][letter] = number = self._number(frozenset(after), stem)
        return number

    def weight(self, word: str) -> float:
        """The weight of the best entry that the word is, 0 if none."""
        at = 0
        for letter in word:
            step = self.moves[at].get(letter)
            at = self._move(at, letter) if step is None else step
            if not self.states[at][0]:
                break
        return self.weights[at]


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon weights, ordinary words that only a mistake would make an entry, and the logistic model's coefficients."""

    entries: dict[str, float]
    ordinary: frozenset[str]
    coefficients: tuple[float, ...]


class Reader:
    """Reads texts for a model in one worker, and remembers the words met."""

    def __init__(self, model: ToxicityModel):
        self.model, self.automaton = model, LexiconAutomaton(model.entries)
        self.harmless: set[str] = set()
        self.harmful: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        parts = [p for p in spellings(word) if p not in self.model.ordinary]
        return max(map(self.automaton.weight, parts), default=0.0)

    def features(self, text: str) -> tuple[float, float, float]:
        """Abuse in all, abuse for the text's length, and what is only quoted."""
        words = text.lower().split()
        met = set(words)
        for word in met - self.harmless - self.harmful.keys():
            if weight := self._weight(word):
                self.harmful[word] = weight
            else:
                self.harmless.add(word)
        found = met & self.harmful.keys()
        if len(self.harmless) > MOST_KEPT:
            self.harmless.clear()
        direct = quoted = 0.0
        within: set[int] = set()
        for first, last in quotations(words) if found else ():
            within.update(range(max(first, last - WINDOW), min(last, first + WINDOW) + 1))
        for at, word in enumerate(words) if found else ():
            if word in found:
                if at in within:
                    quoted += self.harmful[word]
                else:
                    direct += self.harmful[word]
        return math.log1p(direct), math.log1p(1000 * direct / (len(words) + 20)), math.log1p(quoted)

    def scores(self, texts: list[str]) -> np.ndarray:
        values = np.array([(1.0, *self.features(t)) for t in texts]).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(values @ np.array(self.model.coefficients), -30, 30)))


def fit_logistic(values: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[float, ...]:
    """Coefficients of a logistic model with an intercept, by Newton's method; without rows, a low constant score."""
    x = np.column_stack([np.ones(len(values)), values])
    weights = np.array([-3.0, *[0.0] * values.shape[1]])
    for _ in range(60 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        ridge = penalty * np.array([0.01, *[1.0] * values.shape[1]])
        slope = x.T @ (labels - p) - ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), slope)
        weights = weights + step / max(1.0, np.abs(step).max())  # a full step may overshoot where classes are well apart
    return tuple(weights.tolist())


def _stems(words: list[str]) -> set[str]:
    return {w for w in words} | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) > n}


def _count_stems(word_sets: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """In how many of the word sets each word and each beginning occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for words in batch.column("words").to_pylist():
                seen.update(_stems(words) if wanted is None else _stems(words) & wanted)
        yield pa.RecordBatch.from_pydict({"stem": pa.array(seen.keys(), pa.string()), "n": pa.array(seen.values(), pa.int64())})

    return word_sets.select("words").mapInArrow(count, "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))


_FACTORS = np.random.default_rng(1).integers(1, 1 << 63, MINIMA, dtype=np.uint64) | np.uint64(1)


def word_minima(words: list[str]) -> np.ndarray:
    """The smallest hash of the words under each of ``MINIMA`` hash functions."""
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    return np.array([(hashes * f).min(initial=~np.uint64(0)) >> np.uint64(32) for f in _FACTORS], np.uint32)


def without_near_copies(minima: np.ndarray) -> list[int]:
    """The first row of each connected group of near copies. ``minima``: a row for each text."""
    above = list(range(len(minima)))

    def root(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for start in range(0, MINIMA, BAND):
        first: dict[bytes, int] = {}
        for i, key in enumerate(minima[:, start : start + BAND]):
            j = first.setdefault(key.tobytes(), i)
            a, b = sorted((root(i), root(j)))
            if a != b and (minima[i] == minima[j]).mean() >= LEAST_ALIKE:
                above[b] = a
    return [i for i, over in enumerate(above) if i == over]


def _has(entries: dict[str, float], word: str) -> bool:
    """Whether the word, or a beginning of it, is an entry as it is written."""
    return word in entries or any(word[:n] + "*" in entries for n in BEGINNINGS)


def choose_entries(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """The words and beginnings that mark toxic texts, with weights up to 1.

    Words under a beginning stay, since only whole words are also found with a mistake.
    """
    entries = {}
    rate = n_toxic / (n_toxic + n_clean)
    for stem, a in toxic.items():
        b = clean.get(stem, 0)
        share = a / (a + b)
        evidence = 2 * (a * math.log(share / rate) + (b * math.log((1 - share) / (1 - rate)) if b else 0))
        if share >= LEAST_SHARE and evidence >= LEAST_EVIDENCE:
            entries[stem] = share
    for stem in sorted((s for s in entries if s.endswith("*")), key=len):
        if stem in entries:
            below = [s for s in entries if s != stem and s.startswith(stem[:-1])]
            if any(toxic[s] >= 0.95 * toxic[stem] for s in below):
                del entries[stem]  # a longer entry says the same
            else:
                for s in below:
                    if s.endswith("*"):
                        del entries[s]
    return entries


def learn_toxicity(docs: DataFrame, labels: DataFrame, train: Column, most_labelled: int = MOST_LABELLED) -> ToxicityModel:
    """Fit a model on labelled texts (``labels``: doc_id, toxic 0/1) for which ``train``, over doc_id, holds.

    At most about ``most_labelled`` rows are used, chosen by a hash. Labels other than 0 and 1 are left out. Near copies
    of one label count once towards the lexicon, so that words of one much-copied text don't enter it.
    """
    known = labels.select("doc_id", "toxic").filter(F.col("toxic").isin(0, 1) & train).dropDuplicates(["doc_id"])
    n = max(1, known.count())
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, most_labelled / n)))
    sample = saved(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id"), "labelled-texts")

    def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = [sorted(set(_LETTERS.findall(t.lower()))) for t in batch.column("text").to_pylist()]
            names = np.array([xxh64_intdigest(" ".join(ws)) for ws in words], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("toxic").cast(pa.int32()), pa.array(names),
                    pa.array([word_minima(ws).tobytes() for ws in words], pa.binary()), pa.array(words, pa.list_(pa.string())),
                ],
                names=["toxic", "name", "minima", "words"],
            )

    sets = sample.mapInArrow(word_sets, "toxic int, name long, minima binary, words array<string>")
    sets = saved(sets.dropDuplicates(["toxic", "name"]), "labelled-words")
    once = []
    for toxic in (0, 1):
        rows = sorted(sets.filter(F.col("toxic") == toxic).select("name", "minima").collect())
        minima = np.frombuffer(b"".join(r["minima"] for r in rows), np.uint32).reshape(-1, MINIMA)
        once += [(toxic, rows[i]["name"]) for i in without_near_copies(minima)]
    sets = sets.join(docs.sparkSession.createDataFrame(once, "toxic int, name long"), ["toxic", "name"], "left_semi")
    sizes = {r["toxic"]: r["count"] for r in sets.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    entries: dict[str, float] = {}
    ordinary: frozenset[str] = frozenset()
    if n_toxic and n_clean:
        often = 2 * math.log((n_toxic + n_clean) / n_toxic)  # the most evidence that one text can give
        toxic_sets, clean_sets = sets.filter("toxic = 1"), sets.filter("toxic = 0")
        toxic = {r["stem"]: r["n"] for r in _count_stems(toxic_sets).filter(F.col("n") * often >= LEAST_EVIDENCE).collect()}
        clean = {r["stem"]: r["n"] for r in _count_stems(clean_sets, frozenset(toxic)).collect()}
        entries = choose_entries(toxic, clean, n_toxic, n_clean)

        def near_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton, met, near = LexiconAutomaton(entries), set(), set()
            for batch in slices(batches, "text"):
                words = {w for t in batch.column("text").to_pylist() for w in spellings(t.lower())} - met
                met = words if len(met) > MOST_KEPT else met | words
                near |= {w for w in words if automaton.weight(w) and not _has(entries, w)}
            yield pa.RecordBatch.from_pydict({"word": pa.array(sorted(near), pa.string())})

        clean_texts = sample.filter("toxic = 0").select("text")
        ordinary = frozenset(r["word"] for r in clean_texts.mapInArrow(near_spellings, "word string").distinct().collect())

    untrained = ToxicityModel(entries, ordinary, (0.0,) * 4)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(untrained)
        for batch in slices(batches, "text"):
            values = [reader.features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.float64()) for x in zip(*values, strict=True)] + [batch.column("toxic").cast(pa.float64())],
                names=["a", "b", "c", "toxic"],
            )

    rows = np.array(sample.mapInArrow(features, "a double, b double, c double, toxic double").collect(), float).reshape(-1, 4)
    return ToxicityModel(entries, ordinary, fit_logistic(rows[:, :3], rows[:, 3]))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every whole text: doc_id, score (0 to 1), predicted (1 from a score of 0.5).

    ``docs``: doc_id, text; other columns are ignored. One row per input row; null and empty texts are scored as texts
    without a find. An empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in slices(batches, "text"):
            scores = reader.scores([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below 0.5."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(reader.scores([t or "" for t in batch.column("text").to_pylist()]) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its id as text, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, by a model of the labelled documents that aren't held out."""
    docs = read(spark, folder, "documents")
    model = learn_toxicity(docs, read(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    return score_texts(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
