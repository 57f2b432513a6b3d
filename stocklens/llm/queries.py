"""Each text operation applied to a folder of Parquet tables, as a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.balanced_shards import shard_report
from stocklens.llm.benchmark_overlap import benchmark_passages
from stocklens.llm.count_filter import in_fold, train_and_score
from stocklens.llm.encoding import token_counts, tokenizer_path
from stocklens.llm.length_histogram import context_limits, length_histogram
from stocklens.llm.license_templates import scan_licenses
from stocklens.llm.packing import pack_documents
from stocklens.llm.record_files import read_token_records, write_token_records
from stocklens.llm.simhash import near_duplicate_groups
from stocklens.llm.site_lines import drop_boilerplate
from stocklens.llm.subspace_join import near_duplicate_vectors
from stocklens.llm.toxicity import score_toxicity, train_on
from stocklens.operators.staging import new_folder, stage
from stocklens.sources.tables import read_table

#: Ids appended to each document in record files and in packed sequences.
RECORD_END_ID, PACKING_END_ID = 2, 0
#: Shards that documents are dealt to.
SHARDS = 24


def context_limit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document length in tokens, what it would cut and keep as a context limit."""
    histogram = length_histogram(token_counts(read_table(spark, data_dir, "documents"), tokenizer_path()))
    return context_limits(stage(histogram, "length-histogram"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that are common on their source, and how many lines each lost."""
    rows = drop_boilerplate(read_table(spark, data_dir, "documents"))
    return rows.select("document.doc_id", "document.source", "document.text", "dropped_lines")


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to record files and describes each as read back from them.

    ``start`` counts the ids of all documents before it in id order;
    ``ids_crc32`` is the CRC-32 of its ids as 32-bit integers.
    """
    folder = new_folder(spark, "token-records")
    index = write_token_records(read_table(spark, data_dir, "documents"), folder, tokenizer_path(), RECORD_END_ID)
    return read_token_records(index, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, radius=4)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's near-duplicate links within its label, its group, and whether it represents the group."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), least_cosine=0.93)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and texts in every document.

    ``n_base`` counts the places of licence phrases; ``first_word`` and
    ``last_word`` are their smallest and largest word numbers. ``labels`` adds
    the accepted licence templates to the phrases' labels. ``score`` is 1 for
    a document with an accepted template, 0.5 for one with phrases only, else 0.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    templates = F.size("template_labels") > 0
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("phrase_words").cast("long").alias("n_base"),
        F.array_min("phrase_words").alias("first_word"),
        F.array_max("phrase_words").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "template_labels")), ",").alias("labels"),
        F.when(templates, 1.0).when(F.size("phrase_words") > 0, 0.5).otherwise(0.0).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item, the edits and the passage."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 1024 tokens.

    ``ids_crc32`` is the CRC-32 of the piece's ids as 32-bit integers.
    """
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(), PACKING_END_ID)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select(F.col("id").alias("doc_id"), "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of six sevenths of them.

    ``held_out`` marks the documents that the model has not seen.
    """
    model, scores = train_and_score(read_table(spark, data_dir, "documents"), in_fold("doc_id", 7, 2))
    return scores.select(
        F.col("id").alias("doc_id"),
        in_fold("id", 7, 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learnt from four fifths of the labels.

    ``held_out`` marks the documents whose labels were not used.
    """
    docs = read_table(spark, data_dir, "documents")
    network = train_on(docs, read_table(spark, data_dir, "labels").filter(~in_fold("doc_id", 5, 0)))
    found = score_toxicity(docs.select("doc_id", "text"), network)
    return found.select(
        "document.doc_id", in_fold("document.doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals all documents to 24 shards of nearly equal bytes, writes them, and tells where each document lies."""
    return shard_report(read_table(spark, data_dir, "documents"), new_folder(spark, "document-shards"), SHARDS)
