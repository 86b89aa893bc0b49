"""Check the built-in corpus queries against plain Python reference implementations on the sample tables."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from periapsis.llm import queries
from tests.llm.corpus import collect_sorted
from tests.llm.test_neighbours import recall
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_simhash import find_connected_components, fingerprint
from tests.llm.test_suffix_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def column(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0])[column_name].to_pylist()


@pytest.fixture(scope="module")
def texts(data_dir):
    return column(data_dir, "documents", "text")


def test_long_repeats(spark, data_dir, texts):
    expected = brute_force_dedup(texts, 400)
    for row, text in zip(
        collect_sorted(queries.long_repeats(spark, data_dir)), texts, strict=True
    ):
        (spans, retained_bytes), size = expected[text], len(text.encode())
        assert list(row.values())[1:] == [
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        ]


def test_embedding_neighbours(spark, data_dir):
    ids, vectors = (
        column(data_dir, "embeddings", name) for name in ("vec_id", "embedding")
    )
    neighbours = queries.embedding_neighbours(spark, data_dir).collect()
    assert {row.query_id for row in neighbours} == {
        vec_id for vec_id in ids if vec_id % 20 == 0
    }
    assert recall(neighbours, ids, np.array(vectors), 20) >= 0.95


def test_document_languages(spark, data_dir):
    rows = collect_sorted(queries.document_languages(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    labels = column(data_dir, "documents", "lang")
    assert (
        np.mean(
            [
                row["lang_pred"] == lang
                for row, lang in zip(rows, labels, strict=True)
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_personal_data(spark, data_dir, texts):
    for row, text in zip(
        collect_sorted(queries.personal_data(spark, data_dir)), texts, strict=True
    ):
        spans = ["{}:{}:{}".format(*span) for span in find_reference_spans(text)]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            spans
        )
        assert set(spans) <= set(row["spans"].split(",")) and (
            re.search("[0-9@]", text) or not row["spans"]
        )


def test_page_texts(spark, data_dir):
    rows = collect_sorted(queries.page_texts(spark, data_dir), "page_id")
    for row, page in zip(rows, column(data_dir, "pages", "html"), strict=True):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        ]
        assert row["text"] == "\n\n".join(filter(None, blocks)) and row[
            "n_chars"
        ] == len(row["text"])


def test_repeated_sentences(spark, data_dir, texts):
    rows = collect_sorted(queries.repeated_sentences(spark, data_dir))
    duplicates = [
        rows[i]
        for i, text in enumerate(texts)
        if text in texts[:i] and len(re.findall(r"\.\s\S", text)) > 1
    ]
    assert duplicates and all(row["text"] == "" for row in duplicates)
    assert all(
        (row["text"] == text) == (row["n_removed"] == 0)
        for row, text in zip(rows, texts, strict=True)
    )


def test_benchmark_leaks(spark, data_dir, texts):
    items = dict(
        zip(
            column(data_dir, "benchmark", "item_id"),
            column(data_dir, "benchmark", "text"),
        )
    )
    expected_ids = [
        [item_id for item_id, item in items.items() if item in text] for text in texts
    ]
    assert (
        any(expected_ids)
        and [
            row["item_ids"]
            for row in collect_sorted(queries.benchmark_leaks(spark, data_dir))
        ]
        == expected_ids
    )


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = list(map(fingerprint, texts))
    rows = collect_sorted(queries.simhash_groups(spark, data_dir))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == find_connected_components(
        fingerprints
    )


def test_document_shards(spark, data_dir):
    rows = collect_sorted(queries.document_shards(spark, data_dir))
    assert [row["doc_id"] for row in rows] == column(data_dir, "documents", "doc_id")
    assert all(0 <= row["shard"] < 256 for row in rows)


def test_token_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(str(queries.default_tokenizer_path()))
    for row, text in zip(
        collect_sorted(queries.token_round_trip(spark, data_dir)), texts, strict=True
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        assert list(row.values())[1:] == [
            len(ids),
            *(sha256(payload).hexdigest() for payload in payloads),
        ]
