"""Turn raw documents into packed training sequences: quality filtering, three deduplication stages, and packing.

    spark-submit corpus_pipeline.py /data/corpus /data/packed

Each stage reads the output of the previous one. All stages except the last preserve every input column, regardless of
column names or null values. Texts are never truncated, null text is treated as empty, and every stage accepts an empty
table.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobdeck.llm import quality, queries
from jobdeck.llm.exact_dedup import exact_duplicates
from jobdeck.llm.jaccard_join import near_duplicates
from jobdeck.llm.packing import pack
from jobdeck.llm.substring_dedup import remove_repeats, find_repeats
from jobdeck.llm.texts import DOCUMENT_KEY, documents, join_to_documents
from jobdeck.session import build_session
from jobdeck.sources.scratch import scratch_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with the quality classifier trained on the labelled documents in ``sf_dir``.

    The score threshold is inclusive. Duplicate rows and rows with a null id are scored like any other.
    """
    scored = quality.score(
        docs.select(F.struct("*").alias("row"), "text"),
        queries.quality_classifier(spark, sf_dir),
    )
    return scored.filter(F.col("score") >= queries.MIN_QUALITY).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match apart from whitespace, keeping the longest and breaking ties by smallest id.

    Duplicate rows are reduced to one. Rows with a null id are dropped.
    """
    return _filter_kept_docs(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts with no words are all kept. Duplicate rows are reduced to one. Rows with a null id are dropped.
    """
    return _filter_kept_docs(docs, near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicated passage from the texts, and update ``n_chars``.

    Duplicate rows count as repeats of each other. Rows that have all their words removed, or a null id, are dropped.
    """
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        remove_repeats(docs, find_repeats(docs), F.struct("*").alias("row"))
        .filter("n_removed = 0 OR n_removed < n_words")
        .select(
            F.when(F.col("n_removed") == 0, F.col("row"))
            .otherwise(updated_row)
            .alias("row")
        )
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into chunks and return each chunk's token ids and position in a packed sequence.

    An empty text yields one chunk containing only the end token. Duplicate rows are packed separately. Rows with a null
    id are dropped.
    """
    packed = pack(queries.tokenize_into_chunks(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_filter", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``. Each stage writes a new Parquet table for the next to read."""
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _filter_kept_docs(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return the rows whose id is flagged ``kept``, deduplicated by id and text."""
    keyed_docs = documents(docs, F.struct("*").alias("row")).drop("text")
    return (
        join_to_documents(keyed_docs, dedup_results.filter("kept"), "semi")
        .dropDuplicates(DOCUMENT_KEY)
        .select("row.*")
    )


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), *sys.argv[1:])
