"""Encoding and decoding against the tokenizers library."""

import random

import pandas as pd
from tokenizers import Tokenizer

from qualitygate.llm.bpe import decode_column, default_tokenizer, encode_column, read_tokenizer

LETTERS = [*"aaaabbn  \n\t'sİΣσßÅé́<1٣½中文日本語한🙂👩‍👩‍👧\x00", "<|endoftext|>", "<|startoftext|>", "'re", "ΟΔΟΣ "]


def test_ids_and_text_match_the_library(spark, sf001):
    rng = random.Random(1)
    texts = pd.read_parquet(f"{sf001}/documents.parquet")["text"].tolist()
    texts += ["".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += [None, "", "a" * 50_001, "ab" * 3000, "!" * 999]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    tokenizer = read_tokenizer(default_tokenizer())
    encoded = encode_column(df, tokenizer)
    decoded = {r.doc_id: (r.size, r.decoded) for r in decode_column(encoded.selectExpr("doc_id", "size(ids) size", "ids"), tokenizer).collect()}
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    library = Tokenizer.from_file(default_tokenizer())
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == expected
        assert decoded[i] == (len(expected), library.decode(expected, skip_special_tokens=False))
    assert encode_column(df.limit(0), tokenizer).count() == 0
