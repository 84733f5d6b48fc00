"""Language identification with character n-gram models and calibrated rejection.

For every language, an interpolated Kneser-Ney model of character n-grams is
fitted on a bounded sample of labelled texts.  The models of all languages lie
together in sorted hash arrays, one per n-gram order, with a column of
probabilities per language.  A text gets the language under which its words have
the lowest cross-entropy per character.

Each language also learns, on texts kept out of the fit, how far the
cross-entropy of its own texts strays, by text length.  A text that lies far
outside, such as code or noise, is rejected, though its nearest language is
still reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.sorted_hashes import SortedHashes
from qualitygate.llm.words import mix, pieces
from qualitygate.sources.tables import ensure_checkpoint_dir, load_table

ORDER = 5
# Labelled texts per language for fitting and calibration: the bound of the sample.
TEXTS_PER_LANGUAGE = 600
UNDETERMINED = "und"
# How far a text may stray from its language: in standard deviations, which matter for short texts,
# and in parts of the usual cross-entropy, which leave room for names, quotes and foreign passages.
TOLERANCE, SLACK = 12.0, 0.5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


@dataclass
class LetterRuns:
    """Distinct words of some texts as one array of symbols, and where they occur.

    A word stands after ORDER - 1 zeros and before one; ``predicted`` marks its
    letters and the closing zero.  Occurrence i is of word ``word[i]`` in text ``text[i]``.
    """

    symbols: np.ndarray
    predicted: np.ndarray
    owner: np.ndarray
    text: np.ndarray
    word: np.ndarray


def letter_runs(texts: list[str]) -> LetterRuns:
    """The lower-case runs of letters in texts."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in lowered])
    inside = _letters()[codes]
    edge = np.diff(inside.astype(np.int8), prepend=0)
    starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    lengths = stops - starts
    letters = mix(codes[inside].astype(np.uint64) + np.uint64(1))
    at = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), _BASE, np.uint64))
    hashes = np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(at, lengths)], at) if len(at) else letters
    word, distinct = pd.factorize(hashes)
    first = np.zeros(len(distinct), np.int64)
    first[word[::-1]] = np.arange(len(word))[::-1]
    size = lengths[first]
    padded = size + ORDER
    begin = np.cumsum(padded) - padded
    place = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    symbols = np.zeros(int(padded.sum()), np.uint64)
    symbols[np.repeat(begin + ORDER - 1, size) + place] = letters[np.repeat(at[first], size) + place]
    owner = np.repeat(np.arange(len(size)), padded)
    predicted = np.flatnonzero(np.arange(len(symbols)) - begin[owner] >= ORDER - 1)
    return LetterRuns(symbols, predicted, owner[predicted], np.searchsorted(ends, starts, side="right"), word)


def gram_hashes(symbols: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams of order 0 to ORDER that end at the given places."""
    total, power, found = np.zeros(len(at), np.uint64), np.uint64(1), [np.zeros(len(at), np.uint64)]
    for order in range(1, ORDER + 1):
        total = total + (symbols[at - (order - 1)] + np.uint64(order)) * power
        power = np.multiply(power, _BASE, dtype=np.uint64)
        found.append(mix(total))
    return found


def gram_counts(texts: list[str]) -> list[pd.DataFrame]:
    """Kneser-Ney counts of the n-grams of order 1 to ORDER: (gram, context, suffix, count).

    The highest order counts occurrences, the others the distinct letters before.
    """
    runs = letter_runs(texts)
    grams = gram_hashes(runs.symbols, runs.predicted)
    contexts = [np.zeros(len(runs.predicted), np.uint64), *gram_hashes(runs.symbols, runs.predicted - 1)[:ORDER]]
    often = np.bincount(runs.word, minlength=int(runs.owner.max(initial=-1)) + 1)[runs.owner]
    table = pd.DataFrame({"gram": grams[ORDER], "context": contexts[ORDER], "suffix": grams[ORDER - 1], "count": often.astype(np.float64)})
    tables = [table.groupby("gram").agg({"context": "first", "suffix": "first", "count": "sum"}).reset_index()]
    for order in range(ORDER - 1, 0, -1):
        names = pd.DataFrame({"gram": grams[order], "context": contexts[order], "suffix": grams[order - 1]}).drop_duplicates("gram")
        before = tables[0]["suffix"].value_counts().rename("count").astype(np.float64)
        tables.insert(0, names.merge(before, left_on="gram", right_index=True))
    return tables


@dataclass
class LanguageModels:
    """Log probabilities of n-grams, and log back-off weights of their contexts, for all languages."""

    languages: list[str]
    grams: list[tuple[SortedHashes, np.ndarray]]
    contexts: list[tuple[SortedHashes, np.ndarray]]
    unseen: float
    usual: np.ndarray
    spread: np.ndarray

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters of every text, word ends included, and its mean negative log probability by language."""
        runs = letter_runs(texts)
        grams = gram_hashes(runs.symbols, runs.predicted)
        contexts = gram_hashes(runs.symbols, runs.predicted - 1)
        scores = np.zeros((len(runs.predicted), len(self.languages)), np.float32)
        left = np.arange(len(runs.predicted))
        for order in range(ORDER, 0, -1):
            table, values = self.grams[order - 1]
            found = table.find(grams[order][left])
            scores[left[found >= 0]] += values[found[found >= 0]]
            left = left[found < 0]
            table, values = self.contexts[order - 1]
            found = table.find(contexts[order - 1][left])
            scores[left[found >= 0]] += values[found[found >= 0]]
        scores[left] += np.float32(self.unseen)
        words = int(runs.owner.max(initial=-1)) + 1
        by_word = np.stack([np.bincount(runs.owner, scores[:, k], words) for k in range(len(self.languages))], axis=1)
        letters = np.bincount(runs.text, np.bincount(runs.owner, minlength=words)[runs.word], len(texts))
        total = np.stack([np.bincount(runs.text, by_word[runs.word, k], len(texts)) for k in range(len(self.languages))], axis=1)
        return letters, -total / np.maximum(letters, 1)[:, None]


def combine(counts: dict[str, list[pd.DataFrame]]) -> LanguageModels:
    """Interpolated Kneser-Ney models from the n-gram counts of every language."""
    languages, unseen = sorted(counts), 1 / 0x110000
    grams, contexts = [], []
    shorter, lower = SortedHashes(np.zeros(1, np.uint64)), np.full((1, len(languages)), unseen)
    for order in range(1, ORDER + 1):
        tables = [counts[lang][order - 1] for lang in languages]
        names = pd.concat(tables)[["gram", "context", "suffix"]].drop_duplicates("gram").sort_values("gram")
        keys = SortedHashes(names["gram"].to_numpy(np.uint64))
        places = SortedHashes(np.unique(names["context"].to_numpy(np.uint64)))
        of = places.find(names["context"].to_numpy(np.uint64))
        seen = np.zeros((len(names), len(languages)))
        back = np.ones((len(places.keys), len(languages)))
        for k, table in enumerate(tables):
            count = np.zeros(len(names))
            count[keys.find(table["gram"].to_numpy(np.uint64))] = table["count"]
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = np.bincount(of, count, len(places.keys))
            kinds = np.bincount(of, count > 0, len(places.keys))
            seen[:, k] = np.maximum(count - discount, 0) / np.maximum(total, 1)[of]
            back[total > 0, k] = (discount * kinds / np.maximum(total, 1))[total > 0]
        probability = seen + back[of] * lower[shorter.find(names["suffix"].to_numpy(np.uint64))]
        grams.append((keys, np.log(probability).astype(np.float32)))
        contexts.append((places, np.log(np.maximum(back, 1e-12)).astype(np.float32)))
        shorter, lower = keys, probability
    none = np.zeros(len(languages))
    return LanguageModels(languages, grams, contexts, float(np.log(unseen)), none, none + np.inf)


def _entropies(df: DataFrame, models: LanguageModels, text: str) -> DataFrame:
    """Adds ``__letters`` and ``__entropies``, one per language."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pieces(batch.column(text)):
                part = batch.slice(start, end - start)
                letters, entropies = models.cross_entropies(part.column(text).fill_null("").to_pylist())
                lists = pa.ListArray.from_arrays(np.arange(0, entropies.size + 1, entropies.shape[1], dtype=np.int32), entropies.ravel())
                columns = [*part.columns, pa.array(letters.astype(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "__letters", "__entropies"])

    schema = df.withColumns({"__letters": F.lit(0).cast("long"), "__entropies": F.array().cast("array<double>")}).schema
    return df.mapInArrow(measure, schema)


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels | None:
    """Models from about ``per_language`` texts of each language in ``labelled`` (key, text, lang).

    The sample is drawn by a hash of ``key``.  A quarter of it is kept out of the
    fit and sets the limits of rejection.  Without labelled texts there is no model.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = known.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64(F.col("key"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    ensure_checkpoint_dir(labelled.sparkSession)
    sample = known.join(F.broadcast(share), "lang").where(draw < F.col("share"))
    sample = sample.select("lang", "text", (F.pmod(F.xxhash64("key"), F.lit(4)) == 0).alias("aside")).checkpoint()

    def count(part: pd.DataFrame) -> pd.DataFrame:
        tables = gram_counts(part["text"].tolist())
        columns = {c: [t[c].to_numpy().tobytes() for t in tables] for c in ("gram", "context", "suffix", "count")}
        return pd.DataFrame({"lang": part["lang"].iloc[0], "order": range(1, ORDER + 1), **columns})

    schema = "lang string, order int, gram binary, context binary, suffix binary, count binary"
    counts: dict[str, list[pd.DataFrame]] = {}
    for row in sorted(sample.where("NOT aside").groupBy("lang").applyInPandas(count, schema).collect()):
        columns = {c: np.frombuffer(row[c], np.float64 if c == "count" else np.uint64) for c in ("gram", "context", "suffix", "count")}
        counts.setdefault(row["lang"], []).append(pd.DataFrame(columns))
    counts = {lang: tables for lang, tables in counts.items() if len(tables[0])}
    if not counts:
        return None
    models = combine(counts)
    own = F.element_at("__entropies", F.array_position(F.lit(models.languages), F.col("lang")).cast("int"))
    aside = _entropies(sample.where(F.col("aside") & F.col("lang").isin(models.languages)), models, "text").where("__letters > 0")
    aside = aside.select("lang", "__letters", own.alias("own"))
    usual = aside.groupBy("lang").agg(F.percentile("own", F.lit(0.5)).alias("usual"))
    strays = F.sqrt(F.avg(F.pow(F.col("own") - F.col("usual"), 2) * F.col("__letters")))
    for row in aside.join(F.broadcast(usual), "lang").groupBy("lang").agg(F.first("usual"), strays).collect():
        at = models.languages.index(row[0])
        models.usual[at], models.spread[at] = row[1], max(row[2], 0.1)
    return models


def identify_languages(df: DataFrame, models: LanguageModels | None, text: str = "text", tolerance: float = TOLERANCE, slack: float = SLACK) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    A NULL text, one without letters, and any text without a model are ``und``
    with score 0 and not accepted.  Else the nearest language is named, and the
    text is accepted if its cross-entropy exceeds that language's usual value by
    at most the part ``slack`` of it and ``tolerance`` standard deviations for
    texts of its length.  Columns with the added names are replaced.  An empty table gives an empty result.
    """
    df = df.drop("lang_pred", "score", "accepted")
    if models is None:
        return df.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "accepted": F.lit(False)})
    measured = _entropies(df, models, text)
    best = F.array_min("__entropies")
    at = F.array_position("__entropies", best).cast("int")
    # Twenty letters' worth of evidence, so that long texts don't all score exactly 1.
    weights = F.aggregate("__entropies", F.lit(0.0), lambda total, e: total + F.exp((best - e) * 20))
    limit = F.element_at(_literals(models.usual), at) * (1 + slack) + tolerance * F.element_at(_literals(models.spread), at) / F.sqrt("__letters")
    known = F.col("__letters") > 0
    return measured.withColumns(
        {
            "lang_pred": F.when(known, F.element_at(F.lit(models.languages), at)).otherwise(UNDETERMINED),
            "score": F.when(known, 1 / weights).otherwise(0.0),
            "accepted": known & (best <= limit),
        }
    ).drop("__letters", "__entropies")


def _literals(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the documents are held out of the fit."""
    documents = load_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = fit_languages(documents.where(~held_out).select(F.col("doc_id").alias("key"), "text", "lang"))
    named = identify_languages(documents.select("doc_id", "text"), models)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
