"""Token counts against the tokenizers library."""

import os
import random

import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from qualitygate.llm.bpe import read_tokenizer
from qualitygate.llm.token_counts import TokenCounter, character_classes, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [*"aaaabbn  \n\t'sİΣσßÅé́<1٣½中文日本語한🙂👩‍👩‍👧\x00", "<|endoftext|>", "<|endof", "'re", " 'll", "'ve", "'t", "  ", " ", "　"]


def _texts(sf001):
    rng = random.Random(1)
    texts = pd.read_parquet(f"{sf001}/documents.parquet")["text"].tolist()
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    return texts + [None, "", "a" * 50_001, "ab1é" * 3000, "!" * 999, " " * 300, "<|endoftext|>", "x <|endoftext|>  y\n \n"]


def _expected(texts):
    return [len(e.ids) for e in Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_match_the_library(spark, sf001):
    texts = _texts(sf001)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    tokenizer = read_tokenizer(PATH)
    counts = {r.doc_id: r.n_tokens for r in count_tokens(df, tokenizer).collect()}
    assert [counts[i] for i in range(len(texts))] == _expected(texts)
    assert count_tokens(df.limit(0), tokenizer).count() == 0


def test_counts_without_room_for_states(sf001):
    counter = TokenCounter(read_tokenizer(PATH), tuple(character_classes()), max_states=50)
    texts = _texts(sf001)[-300:]
    for _ in range(2):
        assert counter.count(pa.array(texts, pa.string())).tolist() == _expected(texts)
    assert len(counter.states) <= 50
