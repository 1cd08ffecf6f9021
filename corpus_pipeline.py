"""Preparation of a training corpus, from raw documents to packed windows.

Each stage takes the documents that the stage before has kept and returns documents with the same
columns, except the last, which returns where each piece of text lies in the training windows.

Results on odd input: null and empty texts are near copies of each other, so one document stays for
all of them; of repeated rows one stays; columns beyond those of documents pass through all stages but
the last; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.llm import mixing, packing, repeats, simhash, toxicity
from skytrace.llm.store import passing_tables, read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that score as toxic; the lexicon is learned from the folder's labels."""
    return toxicity.clean_documents(docs, toxicity.learn_lexicon(docs, read(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that an earlier document, or the same one, already has."""
    return repeats.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its share of the token budget asks for."""
    return mixing.mixture(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a data folder; each stage's result is stored for the next.

    The results of the stages stay in the shared folder; tables that a stage needs on its way are deleted.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, sf_dir), name, keep=True)
    return docs
