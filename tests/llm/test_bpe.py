"""Encoding is compared with the tokenizers library, decoding with the original text."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableprofile.llm import bpe
from tableprofile.llm.lexicon import compile_words, word_numbers

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the tests.
TEXTS = ["", None, "the cat sat on the mat, the cat's mat", "it's they'll 'sure ''s 'S don't I'm we've 're'd",
         "a  b   c \n\n d\t\te  ", "  ", "\n", "x<|endoftext|>y <|endoftext|><|endoftext|> 's", "<|endoftext|>",
         "Éçole naïve 東京タワー 🙂🙂 مرحبا १२३ ½ x² ", "  a  b​ c\x85d\x1ce\x00f", "!!!! ### 12345abc",
         "a" * 5000, "the " * 3000, "1234567890" * 40 + "=" * 300, "'", "' 's", "a'", "ab'll's"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(PATH)


def test_numbers_of_a_lexicon():
    words = sorted([b"a", b"ab", b"abc", b"bc", b"xbc", b" the", b" then", "é".encode()])
    asked = [*words, b"x", b"b", b"abcd", b"", b"the"]
    sizes = np.array([len(w) for w in asked])
    data = np.frombuffer(b"".join(asked), np.uint8)
    got = word_numbers(compile_words(words), data, np.cumsum(sizes) - sizes, sizes)
    assert got.tolist() == [*range(len(words)), -1, -1, -1, -1, -1]


def test_shared_endings_share_states():
    apart = compile_words(sorted([b"walking", b"talking", b"baking"]))
    assert len(apart["lexicon_final"]) < sum(map(len, (b"walking", b"talking", b"baking")))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=40), st.text("ab 'slret\n\t.1é", max_size=40)), max_size=5))
def test_any_text_matches_the_library(library, vocabulary, texts):
    specials = {"<|endoftext|>": 50256}
    ids, counts = bpe.encode_texts(vocabulary, specials, texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_encode_and_decode_in_spark(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    name = bpe.prepare(df, PATH, lexicon_size=50)
    out = df.withColumn("ids", bpe.encode("text", name)).withColumn("back", bpe.decode("ids", name)).collect()
    assert len(out) == len(TEXTS)
    for row in out:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    name = bpe.prepare(df, PATH)
    assert df.select(bpe.encode("text", name)).collect() == []


def test_sample_documents(spark, data_dir, library):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    name = bpe.prepare(docs, PATH, lexicon_size=2000)
    for row in docs.select("text", bpe.encode("text", name).alias("ids")).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids


def test_classifying_characters_takes_little_memory():
    code = """
from resource import RUSAGE_SELF, getrusage
from tokenizers import pre_tokenizers
from tableprofile.llm.bpe import character_classes
before = getrusage(RUSAGE_SELF).ru_maxrss
character_classes()
print((getrusage(RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    root = Path(__file__).parents[2]
    assert int(subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, check=True).stdout) < 50
