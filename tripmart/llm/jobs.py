"""The operators as jobs over a folder of tables, each returning one compact row a document, piece or neighbour."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import byte_bpe, collocations, credentials, exact_topk, license_scan, nearest_neighbours, packing, pitman_yor, repeated_text, simhash, token_counts, toxicity
from tripmart.sources.tables import input_table

NEIGHBOURS, QUERY_STEP = 20, 20
SEQUENCE_TOKENS, END_TOKEN = 4096, 2
SHINGLE_WORDS, DIFFERING_BITS = 4, 4
REPEATED_BYTES = 200
#: Labelled texts of each label that the toxicity model learns from.
TOXICITY_SAMPLE = 1500


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(divisor: int) -> Column:
    """A document's fold by the checksum of its id; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again: number of tokens, digest of the ids, digest of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(input_table(spark, source_dir, "documents"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and signatures of every document; the score is the strength of the strongest one, 1 for an identifier tag."""
    found = license_scan.scan_licenses(input_table(spark, source_dir, "documents"))
    first, base = F.col("phrases.first"), F.col("phrases.label")
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    strongest = F.greatest(F.coalesce(F.array_max("detections.priority"), F.lit(0)), F.when(F.size("phrases") > 0, 1).otherwise(0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(first).cast("long").alias("first_word"), F.array_max(first).cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, F.col("detections.label"))).alias("labels"), (strongest / 4.0).alias("score"))


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(input_table(spark, source_dir, "documents"), SHINGLE_WORDS, DIFFERING_BITS)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row a piece."""
    return packing.pack_documents(input_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_TOKEN, SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours.nearest_neighbours(input_table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def unigram_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.token_counts(input_table(spark, source_dir, "documents"), token_counts.sentencepiece_scores(tokenizer_file("piece_bpe_32k.model")))


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings that occur elsewhere too."""
    kept = repeated_text.remove_repeats(input_table(spark, source_dir, "documents"), REPEATED_BYTES)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def top_integer_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest integer products of every twentieth embedding with all others."""
    return exact_topk.exact_topk(input_table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, NEIGHBOURS)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document, learnt from six of seven folds."""
    scored = pitman_yor.score_texts(input_table(spark, source_dir, "documents"), fold(7) != 2)
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model learnt from labelled documents outside fold 0 of 5."""
    return toxicity.fit(*toxicity.labelled_sample(docs, labels.where(fold(5) != 0), TOXICITY_SAMPLE))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four of five folds."""
    docs = input_table(spark, source_dir, "documents")
    scored = toxicity.toxicity(docs, toxicity_model(docs, input_table(spark, source_dir, "labels")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def credential_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: how many of each certain kind, a digest of those, and all spans."""
    found = credentials.find_credentials(input_table(spark, source_dir, "documents"))
    certain = [kind for kind, *_ in credentials.CERTAIN]
    line = lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    joined = lambda spans: F.array_join(F.transform(spans, line), ",")
    counts = [(F.size("spans") - F.size(F.array_remove("spans.kind", kind))).cast("long").alias(f"n_{kind}") for kind in certain]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter("spans", lambda span: span["kind"].isin(certain))), 256).alias("base_sha256"), joined("spans").alias("spans"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(input_table(spark, source_dir, "documents"))
