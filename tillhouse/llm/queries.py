"""Entry points that run each corpus operator with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from tillhouse.llm.chats import format_chats
from tillhouse.llm.exact_dedup import DEDUP_COLUMNS, mark_exact_duplicates
from tillhouse.llm.html_text import extract_main_text, fit_block_weights
from tillhouse.llm.jaccard_join import cluster_near_duplicates
from tillhouse.llm.mixing import mix_sources, temperature_scaled_blocks
from tillhouse.llm.pieces import PieceModel, decode, encode_documents
from tillhouse.llm.search import quantize, top_inner_products
from tillhouse.llm.shards import text_bytes
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`, either a single file or a directory of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and their labels, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def dropout_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with 10% BPE-dropout and flag whether it round-trips losslessly."""
    model = PieceModel()
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), model, dropout=0.1
    )
    lossless = decode(model, col("token_ids")).eqNullSafe(col("text"))
    return encoded.select("doc_id", "token_ids", "n_tokens", lossless.alias("lossless"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing 50-byte substrings seen in an earlier document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text, marking the largest id in each group as the one to keep."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", sha2(text_bytes("text"), 256).alias("text_sha256")
    )
    marked = mark_exact_duplicates(docs, columns=["doc_id", "text_sha256"])
    return marked.select("doc_id", *DEDUP_COLUMNS, "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping any that is a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave documents evenly into one stream, downweighting large sources."""
    docs = read_table(spark, data_dir, "documents")
    blocks = temperature_scaled_blocks(docs)
    return mix_sources(docs, blocks, slots=sum(blocks.values()))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for removing word 13-grams seen in an earlier document."""
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=13
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_block_weights(pages))
