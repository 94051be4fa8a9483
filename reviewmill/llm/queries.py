"""Queries that apply the corpus operators, with production settings, to the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from reviewmill.llm import language_model, secret_scan, toxicity
from reviewmill.llm.decontamination import find_contamination
from reviewmill.llm.exact_dedup import build_index
from reviewmill.llm.lm_scoring import score_documents
from reviewmill.llm.mixing import plan_mix
from reviewmill.llm.pii_surrogates import replace_pii
from reviewmill.llm.simhash import find_near_duplicate_groups
from reviewmill.llm.suffix_dedup import remove_duplicate_substrings
from reviewmill.llm.url_filter import Rule, classify_urls, contains_spam_words
from reviewmill.scale.numbering import number_rows_globally
from reviewmill.sources.datasets import dataset_path

# Spark config key for the PII surrogate secret. The default is public, so it is only suitable for trial runs.
SURROGATE_SECRET_SETTING = "spark.reviewmill.surrogates.secret"
DEMO_SECRET = "trial"
# Weights at the start, middle and end of training, assigned to sources round-robin. Their means are 5, 2 and 1:
# training starts by favouring the highly weighted sources and moves towards a uniform mix.
CURRICULUM = ((6.0, 5.0, 4.0), (1.5, 2.0, 2.5), (0.5, 1.0, 1.5))
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return (
        build_index(read_table(spark, data_dir, "documents")).groups().drop("row_key")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    model = language_model.train(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, DEMO_SECRET)
    pseudonymised = replace_pii(read_table(spark, data_dir, "documents"), secret)
    return pseudonymised.select(
        "doc_id",
        "text",
        size("entities").cast("bigint").alias("n_entities"),
        "entities",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words of each document a corpus-sized training mix uses, and at which positions."""
    return mix_by_curriculum(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a full, partial or edited copy of a benchmark item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all duplicate substrings of at least 400 bytes."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-matched secrets, plus the spans of all findings."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_findings(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint")).drop(
        "row_key"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by the spam rate of its URL template."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        contains_spam_words(col("html")),
        URL_RULES,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, build_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _has_held_out_label().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding the labels held out for evaluation."""
    return toxicity.train_toxicity(docs, labels.filter(~_has_held_out_label()))


def mix_by_curriculum(docs: DataFrame) -> DataFrame:
    """Return per-document usage with ``CURRICULUM`` assigned round-robin to sources (code point order, nulls last)."""
    sources = docs.select(
        col("source").isNull().alias("unnamed"), col("source").cast("string")
    ).distinct()
    schedule_index = ((col("place") - 1) % len(CURRICULUM)).cast("int")
    weights = get(
        array(*(lit(list(schedule)) for schedule in CURRICULUM)), schedule_index
    )
    schedules = number_rows_globally(sources, ["unnamed", "source"], "place").select(
        "source", weights.alias("weights")
    )
    return plan_mix(docs, schedules).usage()


def _has_held_out_label() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of doc_id modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
