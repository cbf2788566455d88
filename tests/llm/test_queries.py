"""Test the corpus queries with production settings on the sample tables, and the full pipeline."""

import random
from collections import Counter
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.comparison import bag
from tests.llm import test_repeats
from tests.llm.corpus import CLASHING_NAMES, make_labelled_docs, random_text
from tillhouse.llm import queries
from tillhouse.llm.expected import load_corpus_sql
from tillhouse.llm.pieces import PieceModel, decode


@pytest.mark.parametrize(
    "name", ["exact_copies", "near_duplicates", "nearest_vectors", "repeated_words"]
)
def test_query_matches_reference_sql(spark, sample_folder, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(table)
    expected = connection.sql(load_corpus_sql(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_folder).toArrow()
    sort_keys = [(column, "ascending") for column in expected.schema.names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_repeated_bytes_matches_brute_force(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")[
        "doc_id", "text"
    ].collect()
    expected = Counter(
        (*leading_fields, len(spans), sha256(remaining_bytes).hexdigest())
        for *leading_fields, spans, remaining_bytes in test_repeats.brute_force_repeated_spans(
            docs, 50, in_words=False
        )
    )
    assert bag(queries.repeated_bytes(spark, sample_folder)) == expected


def test_detects_toxicity_in_held_out_documents(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    scored_df = (
        queries.toxicity_scores(spark, sample_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = bag(scored_df["toxic", "predicted"])
    assert confusion_matrix[1, 1] >= 4 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_encoding_is_lossless_for_all_documents(spark, sample_folder):
    assert set(
        bag(queries.dropout_encoding(spark, sample_folder).select("lossless"))
    ) == {(True,)}


def write_corpus(corpus_dir, docs, labels):
    ids = [doc[0] for doc in docs]
    texts = [doc[1] for doc in docs]
    sources = [None if doc_id is None or doc_id >= 1000 else "web" for doc_id in ids]
    string_columns = {"text": texts, "source": sources} | {
        n: [n] * len(ids) for n in CLASHING_NAMES
    }
    columns = {
        name: pa.array(values, pa.string()) for name, values in string_columns.items()
    }
    table = pa.table({"doc_id": pa.array(ids, pa.int64()), **columns})
    pq.write_table(table, corpus_dir / "documents.parquet")
    label_columns = [
        pa.array([label[n] for label in labels], pa.int64()) for n in (0, 1)
    ]
    pq.write_table(
        pa.table(label_columns, ["doc_id", "toxic"]), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_produces_expected_output_with_edge_case_rows_and_columns(
    spark, tmp_path
):
    rng = random.Random(5)
    docs, labels = make_labelled_docs(300)
    text = random_text(rng, 90)
    long_text = random_text(rng, 60_000)
    edge_case_docs = [
        (1000, text),
        (1001, text),
        (1001, text),
        (1002, f"{text} too"),
        (1003, f"{long_text} nitwit"),
    ]
    edge_case_docs += [(1004, long_text), (1005, ""), (1006, None), (None, "no id")]
    corpus_dir = write_corpus(tmp_path, docs + edge_case_docs, labels)

    docs_df, ids_by_stage = queries.read_table(spark, corpus_dir, "documents"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    non_toxic_ids = [doc_id for doc_id, toxic in labels if not toxic]
    assert ids_by_stage["toxicity"] == Counter(
        [*non_toxic_ids, 1000, 1001, 1001, 1002, 1004, 1005, 1006, None]
    )
    assert ids_by_stage["exact_dedup"] == Counter(
        [*non_toxic_ids, 1001, 1002, 1004, 1006, None]
    )
    assert ids_by_stage["near_dedup"] == Counter(
        [*non_toxic_ids, 1001, 1004, 1006, None]
    )
    assert (
        Counter([1001, 1004, 1006, None])
        < ids_by_stage["mixing"]
        < ids_by_stage["near_dedup"]
    )
    assert ids_by_stage["encoding"] == ids_by_stage["mixing"]
    is_lossless = decode(PieceModel(), col("token_ids")).eqNullSafe(col("text"))
    assert set(bag(docs_df.select(is_lossless))) == {(True,)}


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
