"""Prepare a corpus for training a language model, stage by stage.

Each stage takes the documents that the one before kept, and its result is written and
read again, so that a stop or a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.byte_bpe import decode, encode, read_ranks
from wxledger.llm.common import stored
from wxledger.llm.decontamination import find_items
from wxledger.llm.line_quality import quality_verdicts
from wxledger.llm.near_dedup import near_duplicates
from wxledger.llm.repeats import text_without_repeats
from wxledger.session import read_table

#: Bytes from which a repeated string is removed: about forty words.
REPEAT_BYTES = 250


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines.

    Null, empty and short texts go.  Repeated rows are judged one by one.
    """
    own = ("doc_id", "text", "n_chars")
    others = F.struct("source", *[c for c in docs.columns if c not in (*own, "source")])
    kept = quality_verdicts(docs.withColumn("_others", others), carried=["_others"]).filter("kept")
    rows = kept.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), "_others.*")
    return rows.select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows with the same id one stays, so that later stages don't take them for repeats.
    Null and empty texts resemble nothing and stay.
    """
    kept = docs.join(near_duplicates(docs).filter("kept").select("doc_id"), "doc_id", "left_semi")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = kept.groupBy("doc_id").agg(F.max(F.struct("text", *others)).alias("row"))
    return rows.select("doc_id", "row.*").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that another text keeps; texts left blank go, as do null and empty ones."""
    texts = text_without_repeats(docs, REPEAT_BYTES, keep_one=True).filter(F.col("text").rlike(r"\S"))
    joined = docs.drop("text").join(texts, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return joined.select(*docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table; null and empty texts hold none."""
    found = find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, their number, and the text decoded from them; none for a null text."""
    ranks = read_ranks()
    return decode(encode(docs, ranks), ranks).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", decontaminated),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the tokens of what remains."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
