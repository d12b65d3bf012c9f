"""Exact deduplication using only built-in Spark expressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobdeck.llm.runtime import write_scratch_table, work_tables
from jobdeck.llm.texts import WHITE_SPACE, documents, join_to_documents
from jobdeck.operators.skew import spread_join


def exact_duplicates(
    docs: DataFrame, ignore: str | None = WHITE_SPACE, hash_bits: int = 128
) -> DataFrame:
    """Group documents whose texts are identical after removing all matches of the ``ignore`` regex.

    Documents are grouped by a content hash truncated to ``hash_bits``. Only those that share a hash are reread and
    compared byte by byte, so a collision never merges different texts. Partial aggregation reduces each group to one
    row per task before the shuffle, and a skew-aware join distributes very large groups across tasks.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the
    normalised text. Each group keeps the document with the longest original text, breaking ties by smallest id. Null,
    empty and blank texts form one group. Duplicate rows each count towards ``group_size`` and get the same result.
    Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    normalized_text = F.regexp_replace("text", ignore, "") if ignore else F.col("text")

    def hash_documents(df: DataFrame) -> DataFrame:
        return (
            df.select(
                "doc_id",
                F.length("text").alias("chars"),
                normalized_text.cast("binary").alias("content"),
            )
            .withColumn("text_sha256", F.sha2("content", 256))
            .withColumn("hash", F.unhex(F.substring("text_sha256", 1, hash_bits // 4)))
        )

    with work_tables(docs.sparkSession, "exact-dedup") as store:
        hashes = store(
            hash_documents(documents(docs)).select("doc_id", "hash", "text_sha256")
        )
        duplicate_hashes = store(
            hashes.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidate_ids = store(
            spread_join(
                hashes.drop("text_sha256"),
                duplicate_hashes,
                ["hash"],
                "inner",
                "doc_id",
            ).select("doc_id")
        )
        candidates = store(
            hash_documents(join_to_documents(documents(docs), candidate_ids, "semi"))
        )
        keep_id = F.min(F.struct((-F.col("chars")).alias("shortness"), "doc_id"))[
            "doc_id"
        ]
        groups = store(
            candidates.groupBy("hash", "content").agg(
                keep_id.alias("keep_id"), F.count("*").alias("group_size")
            )
        )
        verified_df = spread_join(
            candidates, groups, ["hash", "content"], "inner", "doc_id"
        ).drop("chars", "content")
        unique_df = hashes.join(candidate_ids, "doc_id", "anti").selectExpr(
            "*", "doc_id AS keep_id", "1 AS group_size"
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        result = verified_df.unionByName(unique_df).select(
            "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
        )
        return write_scratch_table(result, "exact-duplicates")
