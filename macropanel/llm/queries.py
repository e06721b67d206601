"""Queries that run each corpus operator on a data directory's full ``documents`` table, returning one row per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.classifier import fit_quality_model
from macropanel.llm.corpus import (
    ScratchColumns,
    read_benchmark,
    read_documents,
    read_labels,
)
from macropanel.llm.decontamination import with_contamination
from macropanel.llm.jaccard import cluster_near_duplicates
from macropanel.llm.license_texts import build_default_templates
from macropanel.llm.licenses import find_licenses
from macropanel.llm.lines import drop_common_lines
from macropanel.llm.mixing import plan_mix, weight_round_robin
from macropanel.llm.passages import drop_repeated_passages
from macropanel.llm.personal_data import PII_PATTERNS, find_personal_data
from macropanel.llm.quality_rules import evaluate_document_quality
from macropanel.llm.token_files import read_tokens, write_tokens
from macropanel.scratch import resolve_output_dir

TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
MIN_QUALITY_SCORE = 0.5


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices in each document and the licenses they refer to."""
    documents = read_documents(spark, data_dir)
    notice = F.struct("start_word", "end_word", "license", "containment")
    notices_by_document = _collect_findings_by_document(
        documents, find_licenses(documents, build_default_templates(spark)), notice
    )
    notices = F.col("found")
    return notices_by_document.select(
        "doc_id",
        F.size(notices).cast("long").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct(notices["license"])), ",").alias(
            "licenses"
        ),
        _format_entries(notices, "license", "start_word", "end_word").alias("notices"),
        F.array_max(notices["containment"]).alias("containment"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of common lines dropped from each document and a digest of the remaining text."""
    deduplicated = drop_common_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def token_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset and checksum."""
    return export_tokens(read_documents(spark, data_dir), output_dir)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words in each document overlap benchmark items, and a digest of the matching item ids."""
    return with_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. Learned spans are labelled ``likely_<kind>`` and excluded from counts and digest."""
    documents = read_documents(spark, data_dir)
    kind = F.when(F.col("learned"), F.concat(F.lit("likely_"), "kind")).otherwise(
        F.col("kind")
    )
    span = F.struct(
        "start",
        F.array_position(F.lit(list(PII_PATTERNS)), kind),
        "end",
        kind.alias("kind"),
    )
    spans_by_document = _collect_findings_by_document(
        documents, find_personal_data(documents), span
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda entry: entry["kind"].isin(*kinds))

    return spans_by_document.select(
        "doc_id",
        *[
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in PII_PATTERNS
        ],
        F.sha2(
            _format_entries(filter_by_kind(*PII_PATTERNS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_entries(F.col("found"), "kind", "start", "end").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = plan_default_mix(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether they are within the thresholds for its language and source."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_document_quality(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("outlying", ",").alias("outlying"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, and the removed spans."""
    deduplicated = drop_repeated_passages(read_documents(spark, data_dir))
    removed_spans = _format_entries(F.col("removed"), "start", "end").alias("removed")
    return deduplicated.select(
        "doc_id", "n_words", "n_shared_words", "n_removed_words", removed_spans, "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without labels from the held-out third."""
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(documents, read_trusted_ids(spark, data_dir))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids labelled as high quality, excluding the third held out for testing."""
    return (
        read_labels(spark, data_dir)
        .filter(~_is_held_out() & (F.col("quality") == 1))
        .select("doc_id")
    )


def plan_default_mix(documents: DataFrame) -> DataFrame:
    return plan_mix(
        documents, weight_round_robin(SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and read back a per-document summary. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    output_path = resolve_output_dir(documents.sparkSession, output_dir)
    write_tokens(
        documents,
        output_path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME),
        EOS_TOKEN_ID,
    )
    return read_tokens(documents.sparkSession, output_path).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _collect_findings_by_document(
    documents: DataFrame, findings: DataFrame, entry: Column
) -> DataFrame:
    """Return each row's ``doc_id`` with a sorted array, ``found``, of the entries for that id."""
    scratch = ScratchColumns(documents.select("doc_id"))
    findings_by_document = findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(entry)).alias("found")
    )
    return scratch.finish(
        found=F.coalesce(
            scratch.look_up([F.col("doc_id")], findings_by_document)["found"], F.array()
        )
    )


def _format_entries(entries: Column, *fields: str) -> Column:
    """Format entries as a comma-separated string, joining each entry's fields with colons."""
    return F.array_join(
        F.transform(
            entries, lambda entry: F.concat_ws(":", *[entry[name] for name in fields])
        ),
        ",",
    )
