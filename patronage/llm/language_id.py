"""Language identification of mixed-language text.

Every word gets a score for each learned language from its character
trigrams. The script of its letters narrows the candidates first: a language
that was never seen in that script can't win the word. A Viterbi search with
a penalty for each switch then labels spans of words, and the document takes
the language that holds most of its letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import bound_batches, slices, texts_of
from patronage.sources.tables import read_table

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: Ranges of code points by script; letters elsewhere count as one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Thai": [(0xE00, 0xE7F)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
}
# Score of a word in a language that isn't written in the word's script.
_WRONG_SCRIPT = -1000.0


@cache
def _script_table() -> np.ndarray:
    """Script number of each code point; 0 for what isn't a letter."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    table = np.full(0x110000, len(SCRIPTS) + 1, dtype=np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = number
    return table * letters


def _lower(text: str) -> str:
    """Lower case with every character at its old place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c if len(x := c.lower()) != 1 else x for c in text)


@dataclass
class Words:
    """The words (runs of letters) of some texts, and the trigram around each letter."""

    trigrams: np.ndarray  # bucket of each letter's trigram
    first: np.ndarray  # where each word starts among the letters
    script: np.ndarray  # of each word's first letter
    start: np.ndarray  # position in its text
    length: np.ndarray
    text_first: np.ndarray  # where each text starts among the words; one more at the end


def words_of(texts: list[str]) -> Words:
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    codes = np.frombuffer("\n".join([*map(_lower, texts), ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    script = _script_table()[codes]
    letter = script > 0
    padded = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint64)
    at = np.flatnonzero(letter)
    mixed = padded[at] * np.uint64(0x9E3779B97F4A7C15) + padded[at + 1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + padded[at + 2] * np.uint64(0x165667B19E3779F9)
    trigrams = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB) >> np.uint64(48)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    starts = at[first]
    text_starts = np.concatenate([[0], np.cumsum(sizes)])
    text_first = np.searchsorted(starts, text_starts)
    return Words(
        trigrams, first, script[starts], starts - np.repeat(text_starts[:-1], np.diff(text_first)),
        np.diff(first, append=len(at)), text_first,
    )


@dataclass
class LanguageModel:
    languages: list[str]
    log_probability: np.ndarray  # by trigram bucket and language
    scripts: np.ndarray  # by script and language: whether the language is written in it

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-probability of each word in each language."""
        if not len(words.first):
            return np.zeros((0, len(self.languages)))
        scores = np.add.reduceat(self.log_probability[words.trigrams], words.first, axis=0).astype(float)
        possible = self.scripts[words.script]
        scores[~possible] = _WRONG_SCRIPT
        scores[~possible.any(axis=1)] = 0  # a script nobody taught tells nothing
        return scores


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The sequence of languages with the highest sum of word scores less ``penalty`` for each switch."""
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(scores - scores[:, [best]], axis=0)
    low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    if (gain - low).max() <= penalty / 2:
        return np.full(len(scores), best)  # no stretch gains enough elsewhere to pay for its switches
    sums, switches = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(sums)
        source = sums.index(top)
        top -= penalty
        switches.append((source, [s < top for s in sums]))
        sums = [(s if s >= top else top) + x for s, x in zip(sums, row)]
    labels = np.empty(len(scores), dtype=np.int64)
    now = sums.index(max(sums))
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = now
        source, switched = switches[i]
        if switched[now]:
            now = source
    return labels


def train_language_model(labelled: DataFrame, max_documents: int = 20_000) -> LanguageModel:
    """Learn trigram frequencies by language from ``labelled`` (``text, lang``).

    Uses a random sample of about ``max_documents`` rows if there are more;
    rows without text or language are left out. Without any such row the model
    knows no language and every text is ``und`` to it.
    """
    usable = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    total = labelled.where(F.col("lang").isNotNull()).count()
    if total > max_documents:
        usable = usable.sample(max_documents / total, seed=1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trigrams: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in slices(texts.str.len().tolist(), 2_000_000):
                    words = words_of(texts.iloc[part].tolist())
                    trigrams[lang] = trigrams.get(lang, 0) + np.bincount(words.trigrams, minlength=BUCKETS)
                    scripts[lang] = scripts.get(lang, 0) + np.bincount(words.script, words.length, len(SCRIPTS) + 2)
        for lang in trigrams:
            yield pd.DataFrame({"lang": [lang], "trigrams": [trigrams[lang]], "scripts": [scripts[lang]]})

    # The sample is bounded, so eight tasks can count it, and few tables of counts reach the driver.
    rows = usable.repartition(8).mapInPandas(count, "lang string, trigrams array<long>, scripts array<double>").collect()
    languages = sorted({row["lang"] for row in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 2, 0), bool))
    add = lambda column: np.stack([np.sum([r[column] for r in rows if r["lang"] == x], axis=0) for x in languages], axis=1)
    counts, scripts = add("trigrams") + 0.5, add("scripts")
    return LanguageModel(
        languages,
        np.log(counts / counts.sum(axis=0)).astype(np.float32),
        scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1),
    )


def label_texts(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple[str, float, list[dict]]]:
    """Language, score and spans of each text."""
    words = words_of(texts)
    scores = model.word_scores(words)
    found: list[tuple[str, float, list[dict]]] = []
    for a, b in zip(words.text_first[:-1], words.text_first[1:]):
        if a == b or not model.languages:
            found.append((UNDETERMINED, 0.0, []))
            continue
        labels = label_words(scores[a:b], penalty)
        shares = np.bincount(labels, words.length[a:b], len(model.languages))
        top = int(shares.argmax())
        own = scores[a:b].sum(axis=0)
        probability = 1 / np.exp(np.minimum(own - own[top], 50)).sum()
        changes = np.flatnonzero(np.diff(labels, prepend=-1))
        last = np.append(changes[1:], b - a) - 1
        ends = words.start[a:b][last] + words.length[a:b][last]
        spans = [
            {"lang": model.languages[label], "start": start, "end": end}
            for label, start, end in zip(labels[changes], words.start[a:b][changes].tolist(), ends.tolist())
        ]
        found.append((model.languages[top], float(shares[top] / shares.sum() * probability), spans))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 30.0) -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score, spans``, one row per input row.

    ``spans`` lists stretches of one language as ``lang, start, end`` in code
    points. ``score`` is the share of letters in the winning language times its
    probability against the others. Texts that are NULL or hold no letter get
    ``und``, score 0 and no spans. Equal shares go to the language first in
    order. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].str.len().tolist(), 500_000):
                found = label_texts(batch["text"].iloc[part].tolist(), shared.value, penalty)
                result = pd.DataFrame(found, columns=["lang_pred", "score", "spans"])
                result.insert(0, "doc_id", batch["doc_id"].iloc[part].to_numpy())
                yield result

    return texts_of(docs).mapInPandas(
        identify,
        "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>",
    )


def keep_identified(docs: DataFrame, model: LanguageModel, penalty: float = 30.0) -> DataFrame:
    """``docs`` without texts in no language, and with ``lang`` set to the language found; other columns stay.

    Fails if there are documents but the model knows no language, since all of them would go.
    """
    if not model.languages and not docs.isEmpty():
        raise ValueError("the model was trained without a single labelled text")

    bound_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def language(texts: pd.Series) -> pd.Series:
        parts = slices(texts.str.len().fillna(0).tolist(), 500_000)
        found = [x[0] for part in parts for x in label_texts(texts.iloc[part].fillna("").tolist(), model, penalty)]
        return pd.Series(found, dtype=object)

    found = docs.withColumn("_found", language("text")).where(F.col("_found") != UNDETERMINED)
    return found.withColumn("lang", F.col("_found")).drop("_found")


def held_out() -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model learned from the documents that aren't held out."""
    docs = read_table(spark, root, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
