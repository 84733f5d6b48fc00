"""From raw documents to token ids for training.

1. Texts in no known language go.
2. Of exact copies, one stays.
3. Of near copies, one stays.
4. Documents are drawn to the target weights of text forms and languages.
5. The texts that stay are encoded.

Each stage takes and returns documents (doc_id, text, lang, source, n_chars); the
last one returns token ids.  ``run`` writes every stage's result to the shared
folder and reads it again, so no stage repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.bpe import default_tokenizer, encode_column, read_tokenizer
from qualitygate.llm.exact_dedup import drop_exact_copies
from qualitygate.llm.language_id import fit_languages, identify_languages
from qualitygate.llm.mixing import CORPUS_WEIGHTS, mix_to_weights, with_corpus_tree
from qualitygate.llm.near_dedup import drop_near_copies
from qualitygate.sources.tables import fresh_folder, load_table

# Part of the tokens that the mixture keeps: less than all, so that weights can be met without repeats.
MIXTURE_SHARE = 0.7


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that labelled documents have; a missing label is filled in."""
    models = fit_languages(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    named = identify_languages(docs, models).where("accepted")
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose shingles of five words overlap by 80 % or more."""
    return drop_near_copies(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn to the corpus weights, each at most once."""
    levels, ties = ["__domain", "lang", "source"], ["doc_id", "__words"]
    return mix_to_weights(with_corpus_tree(docs), levels, "__words", ties, CORPUS_WEIGHTS, MIXTURE_SHARE).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, lang, source, ids, n_tokens) of every document."""
    encoded = encode_column(docs.select("doc_id", "lang", "source", "text"), read_tokenizer(default_tokenizer()))
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("mixture", target_mixture),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents that pass all stages."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
