"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wé ßa ñe".split()
# Column names that the operators use themselves, plus one that needs quoting.
CLASHING_NAMES = (
    "id digest group row digit kept keep_id group_size decided spans size shard payload node"
    " component component_id score slot position block part rank token_ids column_0 _salt a.b"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_docs(seed: int = 0) -> list[Doc]:
    """Generate exact and near duplicates, shared passages, nulls, empty texts, repeated rows and IDs."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randint(1, 90)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, rng.choice(texts[:12]) + " end", rng.randint(0, 4))
        for _ in range(50)
    ]
    texts += rng.choices(texts, k=15)
    passage = random_text(rng, 25)
    texts += [
        f"{random_text(rng, n % 9)} {passage}\n{random_text(rng, n % 5)}"
        for n in range(30)
    ]
    texts += [
        " ".join(passage.split()[n : n + size])
        for n in range(4)
        for size in (12, 13, 14)
    ]
    texts += [
        passage.upper(),
        passage.replace(" ", " \t\r\n"),
        passage.replace(" ", " "),
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n ",
        " \n ",
        "a",
        "A",
        "\0" * 60,
        "\0" * 70,
        "😀" * 30,
    ]
    texts += ["😀" * 20 + "😁", "a " * 300, "a " * 200 + "b", "ab" * 400, "ba" * 30]
    ids = rng.sample(range(-50, 1000), len(texts))
    docs: list[Doc] = list(zip(ids, texts))
    duplicate_id_docs = [(ids[0], texts[1]), (ids[2], texts[2] + " more")]
    boundary_id_docs = [
        (2**63 - 1, texts[3] + " last"),
        (-(2**63), texts[4] + " first"),
    ]
    return (
        docs
        + docs[:3]
        + duplicate_id_docs
        + boundary_id_docs
        + [(None, texts[5]), (None, random_text(rng, 30))]
    )


def create_docs_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    return spark.createDataFrame(docs, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def make_labelled_docs(
    num_docs: int, seed: int = 0
) -> tuple[list[Doc], list[tuple[int, int]]]:
    """Generate documents and toxicity labels. Every fourth has a mock insult in one sentence."""
    rng = random.Random(seed)
    docs = []
    for doc_id in range(num_docs):
        sentences = [
            random_text(rng, rng.randint(3, 15)).split()
            for _ in range(rng.randint(1, 8))
        ]
        if doc_id % 4 == 0:
            insult = rng.choice(["nitwit", "blockhead", "numbskull", "dimwit"])
            rng.choice(sentences).insert(rng.randrange(3), insult)
        docs.append(
            (
                doc_id,
                " ".join(" ".join(words).capitalize() + "." for words in sentences),
            )
        )
    return docs, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(num_docs)]
