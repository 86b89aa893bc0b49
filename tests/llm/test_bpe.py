import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from periapsis.llm import bpe
from periapsis.llm.queries import default_tokenizer_path
from periapsis.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    collect_sorted,
    with_clashing_columns,
)


def make_transducer(tmp_path, lexicon):
    path = tmp_path / f"lexicon-{len(lexicon)}"
    path.write_bytes(compile_transducer(lexicon))
    return Transducer(str(path))


def test_transducer_matches_only_lexicon_words(tmp_path):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("ab\0é😀", k=rng.randint(0, 6))) for _ in range(3_000)}
    )
    lexicon = {
        word: tuple(rng.choices(range(3), k=rng.randint(0, 4)))
        for word in rng.sample(words, 700)
    }
    assert make_transducer(tmp_path, lexicon).lookup(pa.array(words)).to_pylist() == [
        list(lexicon[word]) if word in lexicon else None for word in words
    ]
    assert make_transducer(tmp_path, {}).lookup(pa.array(["a", ""])).to_pylist() == [
        None,
        None,
    ]


def test_transducer_shares_suffix_states(tmp_path):
    suffixes = {"alking": 100, "alked": 101}
    lexicon = {
        stem + suffix: (ord(stem), token_id)
        for stem in "bctw"
        for suffix, token_id in suffixes.items()
    }
    # States: start, 4 up to the branch after "alk", one each for "i", "in" and "e", end-of-word, and accept.
    assert make_transducer(tmp_path, lexicon).states == 10


@pytest.mark.parametrize("lexicon_size", [0, 300, 150_000])
def test_encode_and_decode_match_tokenizers_library(spark, lexicon_size):
    rng = random.Random(lexicon_size)
    fragments = [
        *"aeSTİΣς'’.!1²½ \t\n\0\x1c\x85\xa0̣́ ​﻿漢한가😀ẞŉ",
        "'re",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        " \n",
        "It's <|startoftext|><|ENDOFTEXT|> we'VE!'s",
        generate_text(1, 50_000, "cc"),
        "aé" * 40_000,
    ]
    texts += [
        " ".join(
            f"a{chr(codepoint)}b {chr(codepoint)}!"
            for codepoint in [*range(0x250), *range(0x2000, 0x2070)]
        )
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [
        "".join(map(chr, rng.sample(block, 9_999)))
        for block in (range(0xD800), range(0xE000, 0x20000))
    ]
    docs = with_clashing_columns(
        documents(spark, [*texts, "same", "same"], [*range(len(texts)), None, None])
    )
    codec = bpe.compile_codec(docs, default_tokenizer_path(), lexicon_size)
    tokenizer = Tokenizer.from_file(str(default_tokenizer_path()))
    rows = collect_sorted(
        bpe.encode(docs, codec).withColumn("decoded", bpe.decode("token_ids", codec))
    )
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            row["token_ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        ), ascii(row["text"])
        assert row["decoded"] == tokenizer.decode(
            row["token_ids"], skip_special_tokens=False
        )
    assert_input_columns_preserved(rows[0], "token_ids")


def test_handles_empty_input_and_invalid_token_ids(spark):
    codec = bpe.compile_codec(documents(spark, []), default_tokenizer_path())
    assert collect_sorted(bpe.encode(documents(spark, []), codec)) == []
    ids_df = spark.sql(
        "VALUES (0, array(0, NULL, -1, 99999, 1)), (1, NULL), (2, array()) AS lists(doc_id, ids)"
    )
    assert [
        row["text"]
        for row in collect_sorted(ids_df.withColumn("text", bpe.decode("ids", codec)))
    ] == ['! "', None, ""]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(
            default_tokenizer_path().with_name("byte_bpe_50k.json").read_text()
        )
