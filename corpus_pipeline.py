"""Build a training stream from raw documents: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources, temperature_scaled_blocks
from tillhouse.llm.pieces import PieceModel, encode_documents
from tillhouse.llm.queries import TOXICITY_THRESHOLD, read_table, toxicity_model
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.sources.scratch import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Keep null and empty texts."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster. A text with no words is its own cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and interleave all sources in stream order. Null counts as a source."""
    blocks = temperature_scaled_blocks(docs)
    return mix_sources(docs, blocks, slots=sum(blocks.values()), with_schedule=False)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with BPE dropout, adding `token_ids` and `n_tokens`. Both are null for null text."""
    return encode_documents(docs, PieceModel())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each reads its input from Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        previous_outputs = []
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return workspace.keep(STAGES[-1][1](spark, docs, sf_dir))
