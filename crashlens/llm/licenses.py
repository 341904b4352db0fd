"""License wording found by templates with optional and replaceable parts.

Each template becomes an automaton over words. A text matches where its words
lead from the automaton's start to its end: mandatory wording word for word,
optional wording or none, and any words where the template lets them be
replaced. Case, punctuation and line breaks don't matter. One pass over the
documents, no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.license_templates import LICENSES, PHRASES
from crashlens.llm.text import as_bytes, id_and_text, map_batches, read_table

#: ASCII letters in lower case, ASCII digits and all other characters' bytes as they are; the rest separates words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
MATCH = re.compile(r'match="([^"]*)"')
#: Most words that one replaceable part may hold.
REPLACED_WORDS = 40


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class TokenAutomaton:
    """Accepts the wordings that one template allows.

    States are numbered; ``steps`` leads from a state and a word to the next,
    ``anywhere`` to the next whatever the word, and ``free`` on without a word.
    Optional and replaceable parts at the template's start and end say nothing
    about a match and are left out.
    """

    def __init__(self, template: str, replaced_words: int = REPLACED_WORDS):
        self.steps: list[dict[bytes, int]] = [{}]
        self.anywhere: dict[int, int] = {}
        self.free: dict[int, list[int]] = {}
        parts = MARKUP.split(template)
        opened, first, self.end, anchor = [], None, 0, []
        for k, part in enumerate(parts):
            state = len(self.steps) - 1
            if k % 2 == 0:
                words = words_of(part.encode())
                if first is None and words and not opened:
                    first, anchor = state, words
                for word in words:
                    self._step(word)
                if words and not opened:
                    self.end = len(self.steps) - 1
            elif part == "beginOptional":
                opened.append(state)
            elif part == "endOptional":
                if not opened:
                    raise ValueError("a template ends an optional part that it didn't begin")
                self._skip(opened.pop())
            elif part.startswith("var") and (match := MATCH.search(part)):
                self._replaceable(match[1], replaced_words)
                if first is not None and not opened and match[1] not in (".+", ".*"):
                    self.end = len(self.steps) - 1
            else:
                raise ValueError(f"unknown template markup: {part}")
        if opened or first is None:
            raise ValueError("a template needs mandatory wording, and an end for each optional part")
        self.start, self.anchor = first, b" " + b" ".join(anchor) + b" "
        self.reached = [self._reached(s) for s in range(len(self.steps))]

    def _new(self) -> int:
        self.steps.append({})
        return len(self.steps) - 1

    def _step(self, word: bytes) -> None:
        state = len(self.steps) - 1
        self.steps[state][word] = self._new()

    def _skip(self, start: int) -> None:
        """Let the wording since ``start`` be left out."""
        self.free.setdefault(start, []).append(self._join([len(self.steps) - 1]))

    def _join(self, states: list[int]) -> int:
        new = self._new()
        for state in states:
            self.free.setdefault(state, []).append(new)
        return new

    def _replaceable(self, match: str, most: int) -> None:
        start, ends = len(self.steps) - 1, []
        if match in (".+", ".*"):
            ends = [start] if match == ".*" else []
            for state in range(start, start + most):
                self.anywhere[state] = self._new()
                ends.append(state + 1)
        else:
            for phrase in match.split("|"):
                words = words_of(phrase.encode())
                if not words or re.search(r"[\\.*+?()\[\]{}^$]", phrase):
                    raise ValueError(f"replaceable wording must be .+, .* or phrases between |: {match}")
                self.free.setdefault(start, []).append(self._new())
                for word in words:
                    self._step(word)
                ends.append(len(self.steps) - 1)
        self._join(ends)

    def _reached(self, state: int) -> tuple[int, ...]:
        """The state and all that it leads to without a word."""
        found, new = {state}, [state]
        while new:
            more = [s for s in self.free.get(new.pop(), ()) if s not in found]
            found.update(more)
            new += more
        return tuple(found)

    def matches(self, text: bytes, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """First and last word (exclusive) of every match, in order of their ends.

        ``text`` is the words between single blanks. Reading starts wherever
        the template's first words stand and follows all of its ways at once;
        where two meet in one state, the earlier start goes on. The time is
        therefore in proportion to the text, however often its words repeat.
        """
        starts = self._starts(text)
        begin, active, position = next(starts, None), {}, 0
        while begin is not None or active:
            if not active:
                position = begin
            if position == begin:
                for state in self.reached[self.start]:
                    active.setdefault(state, position)
                begin = next(starts, None)
            if position == len(words):
                return
            word, after = words[position], {}
            for state, first in active.items():
                for then in (self.steps[state].get(word), self.anywhere.get(state)):
                    if then is not None:
                        for reached in self.reached[then]:
                            if after.get(reached, position) >= first:
                                after[reached] = first
            active, position = after, position + 1
            if self.end in active:
                yield active[self.end], position

    def _starts(self, text: bytes) -> Iterator[int]:
        at, before, word = text.find(self.anchor), 0, 0
        while at >= 0:
            word += text.count(b" ", before, at)
            yield word
            before, at = at, text.find(self.anchor, at + 1)


def license_matches(docs: DataFrame, templates: list[tuple[str, str, str]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place of every template in every text.

    ``templates`` holds a name, a label and the marked-up wording of each.
    Returns per row the id, ``n_words``, ``n_matched`` (words inside any match)
    and ``matches``, an array of the template's name, its label, and the first
    and last word (exclusive, from 0), in order of place. Null and empty texts
    have no words and no matches; rows with a null or repeated id are read each
    on their own.
    """
    source = id_and_text(docs, id_col, text_col)
    match = pa.struct([("name", pa.string()), ("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())])

    def make():
        automata = [(name, label, TokenAutomaton(wording)) for name, label, wording in templates]

        def one(text: bytes):
            words = words_of(text)
            joined = b" " + b" ".join(words) + b" "
            found = sorted((*place, name, label) for name, label, automaton in automata for place in automaton.matches(joined, words))
            covered = reached = 0
            for first, last, *_ in found:
                covered += max(0, last - max(first, reached))
                reached = max(reached, last)
            return len(words), covered, [{"name": name, "label": label, "first": first, "last": last} for first, last, name, label in found]

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            n_words, covered, found = zip(*map(one, as_bytes(batch.column("text"))))
            columns = [batch.column("id"), pa.array(n_words), pa.array(covered), pa.array(found, pa.list_(match))]
            return pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "n_matched", "matches"])

        return step

    kind = source.schema["id"].dataType.simpleString()
    return map_batches(source, make, f"{id_col} {kind}, n_words long, n_matched long, matches array<struct<name:string,label:string,first:long,last:long>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes.

    ``score`` is the share of its words inside license wording. The columns
    from ``n_base`` to ``base_labels`` tell of the short phrases alone.
    """
    found = license_matches(read_table(spark, folder, "documents"), PHRASES + LICENSES)
    phrases = F.filter("matches", lambda m: m["name"].isin([name for name, *_ in PHRASES]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return found.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases.first")).alias("first_word"),
        F.array_max(F.col("phrases.first")).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.try_divide("n_matched", "n_words"), F.lit(0.0)).alias("score"),
    )
