"""Run the LLM data operators with production settings on a table directory, replacing long outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobdeck.llm import bpe, chat, line_dedup, packing, quality
from jobdeck.llm.embedding_dedup import similar_vectors
from jobdeck.llm.exact_dedup import exact_duplicates
from jobdeck.llm.jaccard_join import near_duplicates
from jobdeck.llm.lm_scoring import score_documents
from jobdeck.llm.substring_dedup import remove_repeats, find_repeats
from jobdeck.llm.texts import WHITE_SPACE
from jobdeck.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
MIN_QUALITY = 0.3

_QUALITY_FOLDS = 5
_MODEL_FOLDS = 10


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read(spark, data_dir, "documents"),
        tokenizer_path(tokenizer_dir),
        with_decoded=True,
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_classifier(
    spark: SparkSession, data_dir: str
) -> quality.CompressionClassifier:
    """Train the quality classifier on the labeled documents, holding out a fifth of the ids for evaluation."""
    train_labels = read(spark, data_dir, "labels").filter(~_is_held_out(_QUALITY_FOLDS))
    return quality.fit(read(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it meets ``MIN_QUALITY``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = quality.score(docs, quality_classifier(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out(_QUALITY_FOLDS).alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, with a digest of the remaining words."""
    # Single spaces are already normalized, so the pattern skips them.
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " ")
    )
    docs = read(spark, data_dir, "documents")
    cleaned = remove_repeats(docs, find_repeats(docs))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus, holding out a tenth of the ids."""
    scores = score_documents(
        read(spark, data_dir, "documents"), is_training=~_is_held_out(_MODEL_FOLDS)
    )
    return scores.select(
        "doc_id", _is_held_out(_MODEL_FOLDS).alias("held_out"), *scores.columns[1:]
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents and return per-document counts and a digest of the remaining text."""
    docs = read(spark, data_dir, "documents")
    cleaned = line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of the turns and loss text parsed back from the formatted output."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_columns = {
        "turns": chat.parse_turns(F.col("formatted")),
        "trained": chat.extract_loss_text(F.col("formatted"), F.col("loss_spans")),
    }
    return (
        chat.format_chats(turns)
        .withColumns(parsed_columns)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and its number of neighbours with cosine similarity of at least 0.9."""
    return similar_vectors(read(spark, data_dir, "embeddings"))


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a training sequence, each with its token ids and their checksum."""
    chunks = packing.split_into_chunks(
        bpe.encode(docs, tokenizer_path(tokenizer_dir)),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's position."""
    chunks = tokenize_into_chunks(read(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack(chunks.drop("token_ids"), SEQUENCE_TOKENS)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity of at least 0.8 on 5-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"))


def _is_held_out(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0
