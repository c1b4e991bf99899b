"""Toxicity by weak supervision: many noisy voters, a model of how far to trust each, and a
linear classifier trained on the labels that this model infers."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.llm.linear import LinearModel, calibrated, fit, hashed_features
from sitewright.llm.quality import labelled_features, labelled_sample
from sitewright.llm.tables import map_rows, materialise, read_table, text_bytes

# English words of abuse, one voter a line.
LEXICONS = (
    "idiot idiots moron morons imbecile fool stupid dumb dumbass retard",
    "scum trash garbage filth vermin parasite parasites subhuman",
    "pathetic worthless useless loser losers clown clowns coward",
    "disgusting disgrace revolting vile repulsive gross ugly",
    "fuck fucking shit bitch bastard asshole crap bullshit",
)
# Phrases aimed at a reader, one voter each.
PATTERNS = (
    rb"\b(?:shut up|drop dead|go to hell|kill yoursel(?:f|ves)|piss off)\b",
    rb"\byou(?:'re| are)? (?:\w+ ){0,2}(?:idiot|moron|scum|trash|loser|clown|stupid|pathetic|worthless)",
)
# Voters whose words are learned from labelled texts: whole words, and beginnings of words.
LEARNED_VOTERS = 3
STEM = 5
LEAST_TEXTS = 4  # labelled toxic texts that a learned word must occur in
LEAST_ODDS = 20.0  # times more often in toxic texts than in others
# Labelled texts of each class that the words are learned from, at most.  They also bound the
# number of learned words, each of which occurs in several of these toxic texts.
LEARNED_ROWS = 10_000


class Voters(NamedTuple):
    """Every voter says "toxic" or abstains; bit n of a vote belongs to voter n."""

    words: dict[bytes, int]
    stems: dict[bytes, int]
    patterns: tuple[bytes, ...]
    count: int

    def vote(self, text: bytes) -> int:
        """``text`` is in lower case."""
        words = set(re.findall(rb"[^\x00-\x20!-/:-@\[-`{-~]+", text))
        votes = 0
        for word in words & self.words.keys():
            votes |= self.words[word]
        for stem in {word[:STEM] for word in words} & self.stems.keys():
            votes |= self.stems[stem]
        for place, pattern in enumerate(self.patterns):
            if re.search(pattern, text):
                votes |= 1 << (self.count - 1 - place)
        return votes


def learn_voters(docs: DataFrame, labels: DataFrame) -> Voters:
    """The fixed voters, and those whose words mark toxic texts among up to ``LEARNED_ROWS``
    labelled ones of each class."""
    known = labelled_sample(labels, "toxic", LEARNED_ROWS).select("doc_id", F.col("label").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    totals = dict(known.groupBy("toxic").count().collect())
    odds = LEAST_ODDS * totals.get(1, 0) / max(1, totals.get(0, 0))
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(
        F.lower("text"), r"[\x00-\x20!-/:-@\[-`{-~]+"))).alias("word")).where("word <> ''")
    # a stem is a beginning in bytes, as the voters cut it; each text counts once for a word
    stems = words.select("toxic", F.substring(F.encode("word", "UTF-8"), 1, STEM).alias("term"), F.lit(1).alias("stem"))
    terms = words.select("toxic", F.encode("word", "UTF-8").alias("term"), F.lit(0).alias("stem")).union(stems)
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    marked = (terms.groupBy("term", "stem").agg(toxic.alias("toxic"), clean.alias("clean"))
              .where(f"toxic >= {LEAST_TEXTS} and toxic >= {odds} * (clean + 0.5)")
              .orderBy(F.desc("toxic"), "term", "stem").collect())
    fixed, count = len(LEXICONS), len(LEXICONS) + 2 * LEARNED_VOTERS + len(PATTERNS)
    of_word: Counter = Counter()
    of_stem: dict[bytes, int] = {}
    for place, line in enumerate(LEXICONS):
        for word in line.split():
            of_word[word.encode()] |= 1 << place
    for number, row in enumerate(marked):  # dealt in turn, so each voter gets frequent and rare ones
        voter = fixed + number % LEARNED_VOTERS + LEARNED_VOTERS * row.stem
        (of_stem if row.stem else of_word)[bytes(row.term)] = (
            (of_stem if row.stem else of_word).get(bytes(row.term), 0) | 1 << voter)
    return Voters(dict(of_word), of_stem, PATTERNS, count)


def infer_labels(votes: np.ndarray, counts: np.ndarray, voters: int, rounds: int = 60) -> np.ndarray:
    """Probability of "toxic" for each distinct vote, from how often each occurs.

    A text is toxic or not, unseen; each voter speaks up with one probability in toxic texts and
    another in clean ones.  Expectation maximisation finds these rates.  Voters that agree more
    than the class explains share their say: each one's evidence is divided by one plus its
    correlations with the others inside the classes.
    """
    said = (votes[:, None] >> np.arange(voters) & 1).astype(float)
    share = counts / counts.sum()
    toxic = np.where(said.sum(1) >= 2, 0.9, np.where(said.sum(1) == 1, 0.4, 0.01))
    say = np.ones(voters)
    for _ in range(rounds):
        prior = np.clip(share @ toxic, 1e-6, 0.5)
        rates = []
        spread = np.zeros((voters, voters))
        for member in (toxic, 1 - toxic):
            weight = share * member
            weight = weight / max(weight.sum(), 1e-12)
            rate = np.clip(weight @ said, 1e-5, 1 - 1e-5)
            off = said - rate
            cross = (off * weight[:, None]).T @ off
            deviation = np.sqrt(np.maximum(np.diag(cross), 1e-9))
            spread += cross / np.outer(deviation, deviation) / 2
            rates.append(rate)
        say = 1 / (1 + np.clip(spread - np.diag(np.diag(spread)), 0, 1).sum(1))
        evidence = said * np.log(rates[0] / rates[1]) + (1 - said) * np.log((1 - rates[0]) / (1 - rates[1]))
        toxic = 1 / (1 + np.exp(-np.clip(evidence @ say + np.log(prior / (1 - prior)), -30, 30)))
    return toxic


def train(docs: DataFrame, labels: DataFrame) -> LinearModel:
    """Learn voters from ``labels``, infer labels for all of ``docs``, fit a classifier on them.

    The classifier is fitted on a bounded sample of documents with inferred labels and calibrated
    on a bounded sample of ``labels``.
    """
    voters = learn_voters(docs, labels)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def vote(batch: pa.RecordBatch) -> dict[str, list]:
        return {"doc_id": batch.column(0),
                "vote": [shared.value.vote(text.lower()) for text in text_bytes(batch.column(1))]}

    votes = materialise(map_rows(docs.select("doc_id", "text"), vote,
                                 f"doc_id {dict(docs.dtypes)['doc_id']}, vote bigint"), "toxicity-votes")
    seen = votes.groupBy("vote").count().toPandas()  # at most one row for each set of voters
    if seen.empty:
        return LinearModel(np.zeros(1 << 18), -1.0)
    inferred = infer_labels(seen["vote"].to_numpy(), seen["count"].to_numpy(), voters.count)
    table = docs.sparkSession.createDataFrame(
        list(zip(seen["vote"].tolist(), inferred.tolist())), "vote bigint, toxic double")
    model = fit(*labelled_features(docs, votes.join(F.broadcast(table), "vote"), "toxic", lower=True))
    share = labels.agg(F.avg("toxic")).first()[0] or 0.5
    return calibrated(model, *labelled_features(docs, labels, "toxic", rows=1_000, lower=True), share)


def score_texts(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Probability that each whole text is toxic: doc_id and score.

    Null and empty texts get the score of a text without words.  Repeated rows score alike; other
    columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        return {"doc_id": batch.column(0),
                "score": [shared.value.probability(hashed_features(text.lower()))
                          for text in text_bytes(batch.column(1))]}

    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from all that uses labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
