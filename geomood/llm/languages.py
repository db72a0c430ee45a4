"""Language of every part of a text.

Each word gets a score per language from the three-character sequences it
holds, learned from labelled documents.  The script of its letters narrows the
languages that may claim it.  The Viterbi algorithm then picks the best
language for each word, where changing language between neighbours costs a
fixed penalty, so mixed texts fall into spans.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomood.llm.store import ship_code
from geomood.sources.tables import read_table

#: First and last code points of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
MAX_TRAINING_ROWS = 6000
MAX_SEQUENCES = 40_000
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.01
REMEMBERED = 500_000
TEXT_BLOCK = 16_000_000
WORD_BLOCK = 500_000


def script(word: str) -> str:
    """Script of a word's first letter; "other" outside the listed ranges."""
    if word.isascii():
        return "latin"
    first = next((ord(c) for c in word if c.isalpha()), 0)
    for name, ranges in SCRIPTS.items():
        if any(low <= first <= high for low, high in ranges):
            return name
    return "other"


def sequences(word: str) -> list[str]:
    """All sequences of three characters in a word with its borders marked."""
    word = f"<{word}>"
    return [word[i:i + 3] for i in range(len(word) - 2)]


@dataclass
class LanguageModel:
    """What each character sequence says for each language, and the scripts they use."""

    languages: list[str]
    rows: dict[str, int]
    weights: np.ndarray
    allowed: dict[str, np.ndarray]
    shares: np.ndarray
    numbers: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None
    letters: np.ndarray | None = None

    def __getstate__(self):
        return self.__dict__ | {"numbers": {}, "table": None, "letters": None}

    def score_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each word for every language, and its number of letters.

        ``allowed`` has the scripts that only some languages use.  Row 0 of ``weights`` is zero and stands for sequences never learned.
        A language that doesn't use a word's script pays a penalty for it.
        """
        letters = np.array([len(w) if w.isalpha() else sum(map(str.isalpha, w)) for w in words], np.int32)
        found, starts, get = [], [], self.rows.get
        for word in words:
            starts.append(len(found))
            found += [get(sequence, 0) for sequence in sequences(word.lower())]
        scores = np.add.reduceat(self.weights[found], starts, axis=0)
        for at, word in enumerate(words if self.allowed else []):
            if (allowed := self.allowed.get(script(word))) is not None:
                scores[at, ~allowed] -= 2 * SWITCH_PENALTY
        scores[letters == 0] = 0
        return scores, letters

    def number(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Rows of ``table`` and ``letters`` for the words of texts; new words are added to them."""
        if self.table is None or len(self.numbers) > REMEMBERED:
            self.numbers = {}
            self.table = np.zeros((0, len(self.languages)), np.float32)
            self.letters = np.zeros(0, np.int32)
        new = list(set().union(*texts).difference(self.numbers))
        if new:
            scores, letters = self.score_words(new)
            self.numbers.update(zip(new, range(len(self.letters), len(self.letters) + len(new)), strict=True))
            self.table = np.concatenate([self.table, scores])
            self.letters = np.concatenate([self.letters, letters])
        return [np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)) for words in texts]

    def label(self, texts: list[str]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
        """Main language, its share of the letters and the spans of several texts; "und" if none was learnt."""
        if not self.languages:
            return [("und", 0.0, [])] * len(texts)
        scores, letters, start, size = [], [], 0, 0
        for stop, text in enumerate(texts, 1):
            size += len(text)
            if size > WORD_BLOCK or stop == len(texts):
                rows = self.number([text.split() for text in texts[start:stop]])
                scores += [self.table[r] for r in rows]
                letters += [self.letters[r] for r in rows]
                start, size = stop, 0
        found = []
        for path, own, text_scores in zip(best_paths(scores), letters, scores, strict=True):
            total = int(own.sum())
            if not total:
                found.append(("und", 0.0, []))
                continue
            by_language = np.bincount(path, weights=own, minlength=len(self.languages))
            evidence = text_scores.sum(0)
            tied = np.flatnonzero(by_language == by_language.max())
            main = tied[np.lexsort((-self.shares[tied], -evidence[tied]))[0]]
            starts = np.flatnonzero(np.diff(path, prepend=-1))
            ends = [*starts[1:], len(path)]
            spans = [(int(a), int(b), self.languages[path[a]]) for a, b in zip(starts, ends, strict=True)]
            found.append((self.languages[main], float(by_language[main] / total), spans))
        return found


def best_paths(scores: list[np.ndarray], penalty: float = SWITCH_PENALTY) -> list[np.ndarray]:
    """Best language per word for several texts at once.

    Step t handles word t of every text that has one, so the cost is one
    short array operation a step instead of one Python step a word.
    """
    sizes = np.array([len(s) for s in scores], np.int64)
    order = np.argsort(-sizes, kind="stable")
    flat = np.concatenate(scores) if scores else np.zeros((0, 1), np.float32)
    first = np.concatenate([[0], np.cumsum(sizes)])[:-1][order]
    longest = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    count = flat.shape[1]
    number = np.min_scalar_type(-count)
    came, own = np.zeros(flat.shape, number), np.arange(count, dtype=number)
    value = np.zeros((len(scores), count))
    for t in range(longest):
        at = first[:active[t]] + t
        before = value[:active[t]]
        top = before.argmax(1)
        switched = before[np.arange(len(top)), top][:, None] - penalty
        stay = before >= switched
        came[at] = np.where(stay, own, top[:, None])
        value[:active[t]] = np.where(stay, before, switched) + flat[at]
    path = np.zeros(len(flat), number)
    state = value.argmax(1).astype(number)
    for t in range(longest - 1, -1, -1):
        at = first[:active[t]] + t
        path[at] = state[:active[t]]
        state[:active[t]] = came[at, state[:active[t]]]
    return np.split(path, np.cumsum(sizes)[:-1]) if scores else []


def fit_languages(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                  max_sequences: int = MAX_SEQUENCES) -> LanguageModel:
    """Learn from the text and lang of at most ``max_rows`` documents with the smallest id hashes.

    Rows without lang or text are left out.  The ``max_sequences`` most
    frequent character sequences form the model, which bounds its size.
    """
    ship_code(docs.sparkSession)
    ids = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id")
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    sample = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
              .join(F.broadcast(ids.distinct()), "doc_id").select("lang", "text"))

    def run(batches):
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                words.setdefault(lang.as_py(), Counter()).update(text.as_py().split())
            rows = Counter()
            for lang, counts in words.items():
                for word, count in counts.items():
                    if any(map(str.isalpha, word)):
                        for sequence in sequences(word.lower()):
                            rows[lang, "sequence", sequence] += count
                        rows[lang, "script", script(word)] += count
            if rows:
                lang, kind, value = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lang), pa.array(kind), pa.array(value), pa.array(rows.values(), pa.int64())],
                    names=["lang", "kind", "value", "n"])

    counts = (sample.mapInArrow(run, "lang string, kind string, value string, n long")
              .groupBy("kind", "value", "lang").agg(F.sum("n").alias("n"))
              .groupBy("kind", "value").agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"),
                                            F.sum("n").alias("n")))
    scripts = {r["value"]: r["by"] for r in counts.where("kind = 'script'").collect()}
    common = (counts.where("kind = 'sequence'").orderBy(F.desc("n"), "value").limit(max_sequences).collect())
    languages = sorted({lang for by in scripts.values() for lang in by})
    words = np.array([sum(by.get(lang, 0) for by in scripts.values()) for lang in languages], float)
    counts_by = np.array([[row["by"].get(lang, 0) for lang in languages] for row in common], float)
    counts_by = counts_by.reshape(len(common), len(languages)) + 0.5
    weights = np.log(counts_by / counts_by.sum(0))
    weights = np.concatenate([np.zeros((1, len(languages))), weights - weights.max(1, initial=-99, keepdims=True)])
    rows = {row["value"]: at for at, row in enumerate(common, 1)}
    allowed = {name: np.array([by.get(lang, 0) >= SCRIPT_SHARE * n for lang, n in zip(languages, words, strict=True)])
               for name, by in scripts.items()}
    allowed = {name: which for name, which in allowed.items() if which.any() and not which.all()}
    return LanguageModel(languages, rows, weights.astype(np.float32), allowed, words / max(words.sum(), 1))


def language_labels(text: Column, model: LanguageModel) -> Column:
    """Struct of lang, score and spans (first word, word after the last, lang) for a text column.

    ``score`` is the share of letters in words of the main language.  A text
    that is null or has no letter gets "und", 0 and no spans.
    """
    @F.arrow_udf("lang string, score double, spans array<struct<start: int, stop: int, lang: string>>")
    def label(texts: pa.Array) -> pa.Array:
        found, block, size = [], [], 0
        for text in texts:
            block.append(text.as_py() or "")
            size += len(block[-1])
            if size > TEXT_BLOCK:
                found += model.label(block)
                block, size = [], 0
        found += model.label(block)
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())])
        return pa.array(
            [{"lang": lang, "score": score,
              "spans": [{"start": a, "stop": b, "lang": c} for a, b, c in spans]} for lang, score, spans in found],
            pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))
    return label(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document: doc_id, held_out, lang_pred, score, spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    labelled = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                           language_labels(F.col("text"), model).alias("found"))
    return labelled.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
