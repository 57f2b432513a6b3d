"""Documents made ready for training: filtered, cleaned, deduplicated, decontaminated and packed.

Each stage works on all documents that the stage before it kept. ``run``
stores every stage's result as Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.benchmark_overlap import benchmark_passages
from stocklens.llm.encoding import tokenizer_path
from stocklens.llm.packing import pack_documents
from stocklens.llm.queries import PACKING_END_ID
from stocklens.llm.simhash import drop_near_duplicates
from stocklens.llm.site_lines import drop_boilerplate
from stocklens.llm.toxicity import score_toxicity, train_on
from stocklens.operators.staging import stage
from stocklens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    network = train_on(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, network).filter("score < 0.5").select("document.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that are common on their source; ``n_chars`` follows the text."""
    rows = drop_boilerplate(docs)
    characters = F.char_length("document.text").cast("long")
    changed = F.col("document").withField("n_chars", characters)
    return rows.select(F.when(F.col("dropped_lines") > 0, changed).otherwise(F.col("document")).alias("document")).select("document.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document"))
    rows = stage(rows, "numbered-documents")
    found = benchmark_passages(rows.select("row", "document.text"), read_table(spark, sf_dir, "benchmark"), id_column="row")
    return rows.join(found.select(F.col("id").alias("row")).distinct(), "row", "left_anti").select("document.*")


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of at most 1024."""
    return pack_documents(docs, tokenizer_path(), PACKING_END_ID).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
