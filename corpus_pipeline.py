"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base_dir) and returns a table that is written and
read again for the next one. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jaccard_join import jaccard_components
from tidemark.llm.jobs import TOKENIZER
from tidemark.llm.mixing import mix_sources
from tidemark.llm.packing import pack_documents
from tidemark.llm.repeated_text import remove_repeated_text
from tidemark.llm.toxicity import learn_examples, score_toxicity
from tidemark.sources.tables import cut_lineage, read_table

#: Words that a worker remembers while it packs; few, as executors still hold memory from the stages before.
PACKING_WORDS = 100_000


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out the documents that their nearest labelled examples call toxic."""
    index = learn_examples(docs, read_table(spark, base_dir, "labels"))
    return score_toxicity(docs, index).where("predicted = 0").select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """docs with row_key, a number of each row's own; stored, so that it stays the same."""
    return cut_lineage(docs.withColumn("row_key", F.monotonically_increasing_id()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, one without an id only if none has any."""
    rows = numbered(docs)
    groups = jaccard_components(rows, doc_id="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = rows.select("row_key", "doc_id").join(groups, "row_key").groupBy("component_id").agg(least.alias("least"))
    return rows.join(kept.select("least.row_key"), "row_key", "left_semi").select(*docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once; every document stays."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = remove_repeated_text(docs, carry=tuple(rest))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    rows = numbered(docs)
    copies = mix_sources(rows, key="row_key").where("copies > 0").select(F.col("key").alias("row_key"), "copies")
    times = F.sequence(F.lit(1).cast("long"), F.col("copies"))
    return rows.join(copies, "row_key").withColumn("copy", F.explode(times)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every training sequence, piece by piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), words=PACKING_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated text", cut_repeated_text),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in base_dir; each is stored before the next begins."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
