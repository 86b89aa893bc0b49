import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from periapsis.llm.queries import default_tokenizer_path
from tests.llm.corpus import (
    SYLLABLES,
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)
from tests.measuring import executed_plans

QUESTION = generate_text(999, 40)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = documents(spark, [QUESTION]).withColumnRenamed("doc_id", "item_id")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_handles_edge_case_rows(spark, data_dir):
    languages = [*SYLLABLES] * 10
    clean_texts = {
        doc_id: generate_text(doc_id, 60_000 if doc_id == 3 else 90, lang)
        for doc_id, lang in enumerate(languages)
    }
    multilingual_text = " ".join(generate_text(77, 30, lang) for lang in SYLLABLES)
    # The email address is synthetic.
    edge_cases = [
        (40, None),
        (41, ""),
        (42, "1 2 3"),
        (43, multilingual_text),
        (5, clean_texts[5]),
        (50, clean_texts[6].title()),
    ]
    edge_cases += [
        (60, f"{generate_text(60, 90)} {QUESTION}"),
        (70, f"{generate_text(70, 90)} jo@example.org"),
        (None, generate_text(80, 90)),
    ]
    ids, texts = zip(*clean_texts.items(), *edge_cases)
    docs = documents(
        spark, texts, ids, lang=languages + [None] * len(edge_cases)
    ).withColumn("n_chars", F.length("text"))
    docs = with_clashing_columns(docs)
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results[name] = collect_sorted(docs)

    ids_by_stage = {
        name: [row["doc_id"] for row in rows] for name, rows in results.items()
    }
    assert ids_by_stage["language_id"] == [*sorted([*clean_texts, 5]), 50, 60, 70, None]
    assert ids_by_stage["simhash_near_dedup"] == [*clean_texts, 60, 70, None]
    assert (
        ids_by_stage["decontamination"]
        == ids_by_stage["pii"]
        == ids_by_stage["bpe"]
        == [*clean_texts, 70, None]
    )
    expected_texts = [
        *clean_texts.values(),
        f"{generate_text(70, 90)} [EMAIL]",
        generate_text(80, 90),
    ]
    assert [(row["text"], row["n_chars"]) for row in results["pii"]] == [
        (text, len(text)) for text in expected_texts
    ]
    assert_input_columns_preserved(results["pii"][0])
    encodings = Tokenizer.from_file(str(default_tokenizer_path())).encode_batch(
        expected_texts, add_special_tokens=False
    )
    assert [row["token_ids"] for row in results["bpe"]] == [
        encoding.ids for encoding in encodings
    ]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, data_dir):
    docs = documents(spark, ["word", "123", None], lang=[None] * 3)
    assert [
        row["text"]
        for row in collect_sorted(
            corpus_pipeline.keep_identified(spark, docs, data_dir)
        )
    ] == ["word"]


def test_near_dedup_does_not_broadcast(spark, data_dir):
    docs = documents(spark, [generate_text(seed % 5, 40) for seed in range(10)])
    with executed_plans(spark) as plans:
        rows = collect_sorted(corpus_pipeline.keep_one_per_group(spark, docs, data_dir))
    assert [row["doc_id"] for row in rows] == [*range(5)]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_handles_empty_corpus(spark, data_dir):
    documents(spark, [], lang=[]).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == ["doc_id", "n_tokens", "token_ids"] and result.isEmpty()
