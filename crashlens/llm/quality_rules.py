"""Line-first cleaning: drop bad lines, then reject documents that lost too much text.

Every line of a text is judged on its own by punctuation, navigation,
boilerplate and repetition rules. Failing lines are removed; a document is
rejected when the removed lines hold more than a given share of its words, or
when a few whole-document limits fail. One pass over the documents, no
shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.text import WHITE_SPACE, as_bytes, code_points, id_and_text, map_batches, read_table

SYMBOLS = b"#*$%&|<>"
#: Characters that prose rarely uses; decoration and markup are full of them.
MARKS = b"#*$%&|<>!{}[]=~^_\\@"
SEPARATORS = frozenset(x.encode() for x in ("|", ">", "<", "»", "«", "•", "·", "::", "/", "-", "–"))
BOILERPLATE = re.compile(
    rb"all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept (?:all )?cookies|enable javascript"
    rb"|lorem ipsum|click here|sign up|log ?in to|skip to (?:main )?content|share (?:this|on)|powered by|released under|licensed under"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the documents' loss."""

    max_marks: float = 0.1  # marks per character of a line
    max_separators: float = 0.2  # separator words per word
    max_repeats: float = 0.2  # words equal to the word before, per word
    max_boilerplate_words: int = 40  # longer lines hold text beside the phrase and stay
    max_loss: float = 0.3  # words in removed lines, per word of the document
    min_words: int = 50
    max_repeat_words: float = 0.5  # words in repeated three-word windows, per word


STATS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lost_words long, "
    "base_failed boolean, kept boolean"
)


def line_fault(line: bytes, words: list[bytes], rules: LineRules) -> str | None:
    """The first rule that a line with words fails, or None."""
    n = len(words)
    if len(line) - len(line.translate(None, MARKS)) > rules.max_marks * (len(line) - n + 1):
        return "punctuation"
    if not SEPARATORS.isdisjoint(words) and sum(w in SEPARATORS for w in words) > rules.max_separators * n:
        return "navigation"
    if n <= rules.max_boilerplate_words and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    if n > 3 and sum(map(bytes.__eq__, words[1:], words)) > rules.max_repeats * n:
        return "repetition"
    return None


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    if len(words) < 4:
        return 0
    number = defaultdict(count().__next__)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] << 32 | ids[1:], return_inverse=True)
    _, windows, times = np.unique(pairs[:-1] << 32 | ids[2:], return_inverse=True, return_counts=True)
    again = times[windows] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : len(words) - 2 + k] |= again
    return int(covered.sum())


def clean_text(text: bytes, rules: LineRules) -> tuple[bytes, tuple]:
    """The text without its failing lines, and the document's measures and verdict."""
    words = text.split()
    n = len(words)
    kept, seen, lost, repeated = [], set(), 0, 0
    for line in text.split(b"\n"):
        own = line.split()
        if own:
            again = line in seen
            repeated += again
            seen.add(line)
            if again or line_fault(line, own, rules):
                lost += len(own)
                continue
        kept.append(line)
    chars = code_points(text) - (len(text) - len(text.translate(None, WHITE_SPACE)))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    again = repeated_window_words(words)
    failed = n < rules.min_words or again > rules.max_repeat_words * n
    return b"\n".join(kept), (n, chars, symbols, repeated, again, lost, failed, not failed and lost <= rules.max_loss * n)


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Judge and clean every text.

    Returns one row per input row: the id, ``cleaned`` (the text without its
    failing lines) and the columns of ``STATS``. A null text counts as empty
    and is rejected, as any text under ``min_words`` is; rows with a null or
    repeated id are judged each on their own.
    """
    source = id_and_text(docs, id_col, text_col)

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            results = [clean_text(t, rules) for t in as_bytes(batch.column("text"))]
            stats = zip(*(r[1] for r in results))
            return pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([r[0] for r in results], pa.binary()).cast(pa.string()), *map(pa.array, stats)], names
            )

        return step

    schema = f"{id_col} {source.schema['id'].dataType.simpleString()}, cleaned string, {STATS}"
    names = [id_col, "cleaned", *(x.split()[0] for x in STATS.split(", "))]
    return map_batches(source, make, schema)


def keep_clean_documents(docs: DataFrame, text_col: str = "text", chars_col: str = "n_chars", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that the rules keep, with failing lines removed from their texts.

    All columns of ``docs`` are returned unchanged but for the text and, where
    there is one, the column that holds its length.
    """

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            results = [clean_text(t, rules) for t in as_bytes(batch.column(text_col))]
            kept = pa.array([r[1][-1] for r in results])
            return with_texts(batch, [r[0] for r in results], text_col, chars_col).filter(kept)

        return step

    return map_batches(docs, make, docs.schema)


def with_texts(batch: pa.RecordBatch, texts: list[bytes], text_col: str, chars_col: str) -> pa.RecordBatch:
    """The batch with other texts and their lengths. Null texts stay null, and their lengths as they were."""
    columns = dict(zip(batch.schema.names, batch.columns))
    missing, made = columns[text_col].is_null(), {text_col: pa.array(texts, pa.binary())}
    if chars_col in columns:
        made[chars_col] = pa.array(list(map(code_points, texts)), pa.int64())
    for name, values in made.items():
        columns[name] = pc.if_else(missing, columns[name], values.cast(columns[name].type))
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the keep-or-reject verdict of every document."""
    return clean_lines(read_table(spark, folder, "documents")).drop("cleaned")
