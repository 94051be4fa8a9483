"""Build a training mix from a raw corpus: filter, deduplicate, decontaminate and order the documents.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewmill.llm.decontamination import drop_contaminated
from reviewmill.llm.exact_dedup import drop_exact_duplicates
from reviewmill.llm.queries import mix_by_curriculum, read_table, build_toxicity_model
from reviewmill.llm.simhash import drop_near_duplicates
from reviewmill.llm.toxicity import drop_toxic
from reviewmill.scale.scratch import ScratchDir, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    return drop_toxic(
        docs, build_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null and empty text are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each cluster.

    Documents are linked when the SimHashes of their 3-word shingles are within Hamming distance 2.
    Documents with null or blank text form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute the words taken from each document and its positions in the training order.

    A null source is treated as its own source. Null text contributes nothing.
    """
    return mix_by_curriculum(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is checkpointed to the shared directory as Parquet, so losing an executor only
    recomputes part of one stage. The stage's input and temporary files are then released.
    """
    scratch = ScratchDir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope():
            docs = scratch.advance(stage(spark, docs, sf_dir))
    return docs
