"""Product type classification using naive Bayes over the words in product names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    lower,
    pmod,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions.codes import product_type
from tillhouse.model.warehouse import TYPE_NAMES
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

_SMOOTHING = 0.1


def predict_types(products: DataFrame, num_folds: int = 10) -> DataFrame:
    """Return each product's `type_id` (null if its category has none) and `predicted_type_id`.

    Names are hashed into `num_folds` folds and predicted out of fold. This prevents label leakage
    from the product or others with the same name, so agreement measures out-of-sample accuracy.
    The model is count-based, so one pass trains all folds: each uses the totals minus its own.
    """
    words = array_distinct(split(lower(trim("product_name")), r"\s+"))
    fold = pmod(xxhash64(words), lit(num_folds)).cast("int")
    tokenized = products.select(
        "product_id", product_type(), fold.alias("fold"), words.alias("words")
    )
    product_words = tokenized.select(
        "product_id", "type_id", "fold", explode("words").alias("word")
    )

    fold_counts = product_words.groupBy("word", "fold").agg(
        *[
            count_if(col("type_id") == type_id).alias(f"uses_{type_id}")
            for type_id in TYPE_NAMES
        ]
    )
    out_of_fold_counts = {
        name: F.sum(name).over(Window.partitionBy("word")) - col(name)
        for name in fold_counts.columns[2:]
    }
    model = materialize(fold_counts.withColumns(out_of_fold_counts))
    vocab_size = model.select("word").distinct().count()
    fold_sizes = (
        tokenized.groupBy("type_id", "fold")
        .agg(count("*").alias("products"), F.sum(size("words")).alias("words"))
        .collect()
    )

    def out_of_fold_total(type_id: int, column: str) -> Column:
        type_rows = [row for row in fold_sizes if row.type_id == type_id]
        totals = [
            sum(row[column] for row in type_rows if row.fold != held_out)
            for held_out in range(num_folds)
        ]
        return lit(totals)[col("fold")]

    def log_posterior(type_id: int) -> Column:
        word_likelihood = (col(f"uses_{type_id}") + _SMOOTHING) / (
            out_of_fold_total(type_id, "words") + _SMOOTHING * vocab_size
        )
        in_vocab = sum(map(col, out_of_fold_counts)) > 0
        log_likelihood = F.sum(when(in_vocab, log(word_likelihood)).otherwise(0))
        return log1p(out_of_fold_total(type_id, "products")) + log_likelihood

    type_scores = [
        struct(
            log_posterior(type_id).alias("score"),
            lit(type_id).cast("bigint").alias("kind"),
        )
        for type_id in TYPE_NAMES
    ]
    return (
        lookup_join(product_words, model, ["word", "fold"], "inner")
        .groupBy("product_id", "type_id", "fold")
        .agg(array_max(array(*type_scores))["kind"].alias("predicted_type_id"))
        .drop("fold")
    )
