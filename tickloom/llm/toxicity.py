"""Toxicity of documents by a learned lexicon matched with a Levenshtein automaton.

Terms and stems are words that labelled toxic documents use in varied contexts and
clean ones hardly use. The automaton of all spellings within one edit is walked
together with the trie of the lexicon, and the result is determinised lazily: most
words leave it after two or three letters. Around each hit, a window of words tells
quotation from abuse. The score is the share of toxic documents among labelled ones
with the same evidence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.tables import saved
from tickloom.llm.workers import kept_model
from tickloom.session import ship_package
from tickloom.sources.tables import read_table

# The classifier is fitted on at most so many labelled documents.
TRAINING_DOCUMENTS = 15_000
MAX_TERMS = 5_000
MIN_CONTEXTS = 5
MIN_STEM_CONTEXTS = 25
MIN_PURITY = 0.95
STEM_LENGTHS = (4, 8)
FUZZY_LENGTH = 5
TOXIC_SCORE = 0.7
CONTEXT_WORDS = 8

EXACT, QUOTED, MISSPELLED, NONE = "exact", "quoted", "misspelled", "none"
_PUNCTUATION = "".join(chr(c) for c in range(33, 128) if not chr(c).isalnum()) + "«»„“”‚‘’…¡¿"
_QUOTES = "\"«»„“”"
MAX_CLEAN_WORDS = 1_000_000


class LexiconAutomaton:
    """Finds words that equal a term, open with a stem, or miss a longer term by one edit."""

    def __init__(self, terms: Iterable[str], stems: Iterable[str] = ()):
        self._children: list[dict[str, int]] = [{}]
        self._accepts: dict[int, bool] = {}   # node of a term: whether it may be misspelled
        self._stems: set[int] = set()
        for term in terms:
            self._accepts[self._insert(term)] = len(term) >= FUZZY_LENGTH
        for stem in stems:
            self._stems.add(self._insert(stem))
        self._moves: dict[tuple[frozenset, str], frozenset] = {}
        self._start = self._closed({(0, 0)})

    def _insert(self, word: str) -> int:
        node = 0
        for letter in word:
            if letter not in self._children[node]:
                self._children[node][letter] = len(self._children)
                self._children.append({})
            node = self._children[node][letter]
        return node

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states behind a letter that the word lacks."""
        lacking = {(c, 1) for node, edits in states if edits == 0 for c in self._children[node].values()}
        return frozenset(states | lacking)

    def _move(self, states: frozenset, letter: str) -> frozenset:
        found = set()
        for node, edits in states:
            child = self._children[node].get(letter)
            if child is not None:
                found.add((child, edits))
            if edits == 0:
                found.add((node, 1))
                found.update((c, 1) for c in self._children[node].values())
        target = self._moves[states, letter] = self._closed(found)
        return target

    def match(self, word: str) -> str | None:
        """``EXACT``, ``MISSPELLED`` or None for a lower-case word."""
        states = self._start
        for letter in word:
            known = self._moves.get((states, letter))
            states = self._move(states, letter) if known is None else known
            if not states:
                return None
            if self._stems and any(e == 0 and node in self._stems for node, e in states):
                return EXACT
        if any(e == 0 and node in self._accepts for node, e in states):
            return EXACT
        return MISSPELLED if any(self._accepts.get(node) for node, e in states if e) else None


def _quoted(words: Sequence[str], at: int) -> bool:
    """Whether a quotation opens in the window before a word and closes after it."""
    def marks(part: Sequence[str]) -> int:
        return sum(w.count(q) for w in part for q in _QUOTES)

    word = words[at]
    core = word.strip(_PUNCTUATION)
    head, _, tail = word.partition(core)
    before = marks([*words[max(0, at - CONTEXT_WORDS):at], head])
    return before % 2 == 1 and marks([tail, *words[at + 1:at + 1 + CONTEXT_WORDS]]) > 0


class Scanner:
    """Evidence of toxicity in texts; remembers clean words between texts."""

    def __init__(self, terms: Iterable[str], stems: Iterable[str]):
        self._automaton = LexiconAutomaton(terms, stems)
        self._clean: set[str] = set()

    def evidence(self, text: str | None) -> str:
        words = (text or "").lower().split()
        hits = {}
        for word in set(words).difference(self._clean):
            kind = self._automaton.match(word.strip(_PUNCTUATION))
            if kind:
                hits[word] = kind
            else:
                self._clean.add(word)
        if len(self._clean) > MAX_CLEAN_WORDS:
            self._clean.clear()
        if not hits:
            return NONE
        places = [(hits[w], _quoted(words, i)) for i, w in enumerate(words) if w in hits]
        for kind in (EXACT, MISSPELLED):
            if (kind, False) in places:
                return kind
        return QUOTED


def _scan(batches: Iterator[pa.RecordBatch], terms: tuple[str, ...], stems: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    scanner = kept_model(Scanner, terms, stems)
    for batch in batches:
        found = [scanner.evidence(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())],
                                         names=["doc_id", "evidence"])


def find_evidence(docs: DataFrame, terms: Sequence[str], stems: Sequence[str] = ()) -> DataFrame:
    """``doc_id, evidence`` of every document of ``docs(doc_id, text)``: the strongest kind of hit."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_scan, terms=tuple(terms), stems=tuple(stems)), "doc_id long, evidence string")


def learn_lexicon(training: DataFrame) -> tuple[list[str], list[str]]:
    """Terms and stems that mark the toxic rows of ``training(text, toxic)``.

    A word counts by the number of different words before it, so that the text of an
    often copied document does not become a term.
    """
    words = F.split(F.lower("text"), r"\s+")
    core = F.regexp_replace("pair.word", r"^[^\p{L}]+|[^\p{L}]+$", "")
    pairs = training.where("text is not null").select(
        "toxic", F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before")))
        .alias("pair")).where("pair.word is not null") \
        .groupBy(core.alias("word"), "pair.before") \
        .agg(F.max("toxic").alias("in_toxic"), F.max(1 - F.col("toxic")).alias("in_clean"))
    counts = saved(pairs.groupBy("word").agg(F.sum("in_toxic").alias("toxic"), F.sum("in_clean").alias("clean"))
                   .where("length(word) > 2"), "word-counts")

    def marks(least: int) -> Column:
        return (F.col("toxic") >= least) & (F.col("toxic") >= MIN_PURITY * (F.col("toxic") + F.col("clean")))

    def top(rows: DataFrame, name: str) -> list[str]:
        return [r[0] for r in rows.orderBy(F.desc("toxic"), name).limit(MAX_TERMS).select(name).collect()]

    prefixes = counts.where(f"length(word) > {STEM_LENGTHS[0]}").select(
        "toxic", "clean", F.explode(F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.length("word") - 1, F.lit(STEM_LENGTHS[1]))))
        .alias("n"), "word").groupBy(F.expr("left(word, n)").alias("stem")) \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count(F.lit(1)).alias("forms"))
    return top(counts.where(marks(MIN_CONTEXTS)), "word"), \
        top(prefixes.where(marks(MIN_STEM_CONTEXTS) & (F.col("forms") >= MIN_CONTEXTS)), "stem")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document of ``docs(doc_id, text)`` by what ``labels(doc_id, toxic)`` teach.

    Returns ``doc_id, held_out, score, predicted``. Labels of held-out documents and null
    labels are not used; repeated labels and other columns do no harm. A null or empty
    text has no evidence and gets the score of such documents; without any labels every
    score is low. Spelling decides, never the document's id, source or language.
    """
    sample = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    training = saved(docs.select("doc_id", "text").join(sample, "doc_id"), "toxicity-training")
    terms, stems = learn_lexicon(training)
    rates = {r.evidence: (r.toxic, r.n) for r in
             find_evidence(training, terms, stems).join(sample, "doc_id")
             .groupBy("evidence").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()}
    # Kinds of evidence too rare to have a rate of their own lean to their usual meaning.
    usual = {EXACT: 0.95, MISSPELLED: 0.75, QUOTED: 0.3, NONE: 0.05}
    score = F.create_map(*[F.lit(x) for kind, rate in usual.items() for x in (
        kind, (rates.get(kind, (0, 0))[0] + 4 * rate) / (rates.get(kind, (0, 0))[1] + 4))])
    return find_evidence(docs, terms, stems).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score[F.col("evidence")].alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every row of ``documents``."""
    return score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic."""
    toxic = score_toxicity(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
