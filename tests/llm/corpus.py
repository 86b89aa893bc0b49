"""Small synthetic corpora and shared helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka ki ku to ta na mi ro su".split(),
    "bb": "sch ei ung ver keit lich ü ö ber".split(),
    "cc": "eau oi é ment que ç aux ier è".split(),
}

# Names that the operators use for their own columns and lambda variables.
CLASHING_COLUMNS = (
    "result text_hash finding found start end lead copies head batch data piece core parts position hash spans span "
    "hit whole values kind rank key first copy group high low cell fingerprint score seed doc n shard slot leaks "
    "removed kept personal_data lang_pred token_ids"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic text of synthetic words, eight per sentence."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    **extra_columns: list
) -> DataFrame:
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_arrays = {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_arrays})
    ).repartition(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in (*CLASHING_COLUMNS, "odd.name")}
    )


def assert_input_columns_preserved(row: dict, *output_columns: str) -> None:
    assert {
        name for name in (*CLASHING_COLUMNS, "odd.name") if row[name] != "own"
    } == set(output_columns)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dicts, sorted by `key` with nulls last."""
    return df.toArrow().sort_by(key).to_pylist()
