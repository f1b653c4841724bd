"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and returns documents
again; the last returns the packed pieces.  ``run`` writes every stage's result to shared
storage before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm import jobs
from tripmart.llm.packing import pack_documents
from tripmart.llm.repeated_text import remove_repeats
from tripmart.llm.simhash import near_duplicates
from tripmart.llm.toxicity import toxicity
from tripmart.session import checkpoint_dir
from tripmart.sources.tables import input_table


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(docs, input_table(spark, source_dir, "labels"))
    scored = toxicity(docs.select(F.struct(*docs.columns).alias("document")), model, "document", inside=True)
    return scored.where("toxicity < 0.5").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate component, that of the smallest id; a repeated row stays once."""
    keyed = docs.withColumn("_key", F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    found = near_duplicates(keyed, jobs.SHINGLE_WORDS, jobs.DIFFERING_BITS, "_key")
    first = found.where("_key = component_id").select("_key").distinct()
    row = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return keyed.join(first, "_key", "left_semi").withColumn("_row", row).where("_row = 1").select(docs.columns)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents without the passages that occur elsewhere too, their number of characters brought up to date."""
    rest = [c for c in docs.columns if c != "text"]
    kept = remove_repeats(docs.select(F.struct(*rest).alias("document"), F.col("text")), jobs.REPEATED_BYTES, "document", whole_characters=True)
    text = F.col("kept").cast("string")
    made = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*[made.get(c, F.col(f"document.{c}")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens in training sequences, one row a piece."""
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), jobs.END_TOKEN, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_duplicates", drop_near_duplicates),
    ("repeated_text", drop_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = posixpath.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = input_table(spark, source_dir, "documents")
    for place, (name, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"{place}-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
