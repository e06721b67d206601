"""Training data pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Null text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from macropanel.llm.classifier import fit_quality_model
from macropanel.llm.corpus import read_benchmark, read_documents
from macropanel.llm.decontamination import drop_contaminated
from macropanel.llm.jaccard import drop_near_duplicates
from macropanel.llm.mixing import apply_mix_plan
from macropanel.llm.queries import (
    MIN_QUALITY_SCORE,
    export_tokens,
    plan_default_mix,
    read_trusted_ids,
)
from macropanel.scratch import resolve_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted using trusted documents as positives. Duplicates get the same score."""
    return docs.filter(
        fit_quality_model(docs, read_trusted_ids(spark, sf_dir)).score()
        >= MIN_QUALITY_SCORE
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated rows, exact duplicates and near duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Repeated documents keep their ids."""
    return apply_mix_plan(docs, plan_default_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each document's token ids and return its position and checksum, read back from the output."""
    return export_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to Parquet and read by the next."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
