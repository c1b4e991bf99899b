"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents again; the last
one returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.llm import near_duplicates, packing, quality, repeats, secrets
from sitewright.llm.tables import materialise, read_table
from sitewright.llm.tokens import tokenizer_file


def with_text(docs: DataFrame, columns: DataFrame) -> DataFrame:
    """``docs`` with its text changed: ``n_chars`` counts the new text; columns as in ``columns``."""
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(dict(columns.dtypes)["n_chars"]))
    return docs.select(columns.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet the quality rules and that the classifier trained on ``labels`` accepts."""
    model = quality.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    kept = quality.judge_texts(docs, model).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat a document one stays, so that ids are unique from here on.
    """
    docs = docs.dropDuplicates(["doc_id"])
    kept = near_duplicates.link_components(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; one left without text stays, empty."""
    cut = repeats.remove_repeats(docs)
    changed = cut.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
    return with_text(changed, docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by a mark."""
    return with_text(secrets.mask_secrets(docs, secrets.train_ratios(secrets.labelled_strings(docs))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences."""
    return packing.pack_texts(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
