"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find well-known forms. The random field tags every word of a line
as begin, inside or outside of a secret from the word's shape, the words next
to it and how much of the document is made of odd words, and so finds secrets
that no pattern names. It learns from lines in which the patterns found
something, and lines in which they didn't. Half of these lines hide the words
next to the secret, so that a secret is also found without a telltale word.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, repeat
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.quality_rules import with_texts
from crashlens.llm.text import as_bytes, id_and_text, map_batches, read_table

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
#: Order of kinds that start at the same place; ``tagged`` spans come from the random field.
KINDS = ("assign", "access", "hex", "tagged")

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPE = bytes.maketrans(
    bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)), b"9" * 10 + b"A" * 26 + b"a" * 26 + b"a" * 128
)
SHAPE_FEATURES = 4096
FORBIDDEN = -1e4
DIGITS = frozenset(b"0123456789")
Span = tuple[int, int, str]


def pattern_spans(text: bytes) -> list[Span]:
    """Byte spans that the patterns match, leftmost and not overlapping within a kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return found


@dataclass(frozen=True)
class Training:
    """Bounds of the sample that the random field learns from, and its fitting."""

    documents: int = 150  # different texts with a pattern's match, and as many of any kind
    lines: int = 600  # pieces of these texts with a match, and as many without
    line_words: int = 12  # words on either side of a match
    steps: int = 80
    rate: float = 0.1
    decay: float = 1e-3


def shape_features(shape: bytes) -> list[int]:
    """Hashed features of a word's shape: letters as a and A, digits as 9."""
    body = shape.strip(b"\"'.,;:!?()[]#*$%&").lower()
    runs = re.sub(rb"(.)\1+", rb"\1", body)
    mixed, length = min(6, len(re.findall(rb"9(?=a)|a(?=9)", runs))), min(2, len(body) // 8)
    names = (b"start", runs[:4]), (b"length", b"%d" % length), (b"mixed", b"%d" % mixed), (b"classes", bytes(sorted(set(body)))[:6]), (b"both", b"%d %d" % (mixed, length)), (b"any", b"")
    return [xxhash.xxh3_64_intdigest(b"=".join(x)) % SHAPE_FEATURES for x in names]


def oddness(share: float) -> int:
    """Feature of the whole document: how many of its words hold digits, in four steps."""
    return int(share > 0.01) + int(share > 0.1) + int(share > 0.5)


class ShapeScores(dict):
    """Number of each word shape, with its tag scores and whether it holds a digit, computed once per task and shape."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.rows = np.zeros((1024, 4))

    def __missing__(self, shape: bytes) -> int:
        number = len(self)
        if number == len(self.rows):
            self.rows = np.concatenate((self.rows, np.zeros_like(self.rows)))
        self.rows[number, :3] = self.weights[shape_features(shape)].sum(axis=0)
        self.rows[number, 3] = b"9" in shape
        self[shape] = number
        return number


class Tagger:
    """Scores of the three tags by shape, by the words before and after, and by tag order."""

    def __init__(self, words: dict[bytes, int]):
        self.words = words  # numbers of known neighbours, from 1; 0 stands for all others
        self.shape = np.zeros((SHAPE_FEATURES, 3))
        self.before = np.zeros((len(words) + 1, 3))
        self.after = np.zeros((len(words) + 1, 3))
        self.document = np.zeros((4, 3))
        self.order = np.zeros((3, 3))

    def emissions(self, words: list[bytes], shapes: list[bytes], scores: ShapeScores) -> np.ndarray:
        """Score of each tag for each word, but for the order of tags."""
        numbers = np.fromiter(map(scores.__getitem__, shapes), np.int64, len(words))
        rows = scores.rows[numbers]
        out = rows[:, :3] + self.document[oddness(rows[:, 3].mean())]
        known = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        if known.any():
            out[1:] += self.before[known[:-1]]
            out[:-1] += self.after[known[1:]]
        return out

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """Viterbi: the tags with the highest total score; a line starts as if after an outside word."""
        total, back = self.order[OUTSIDE] + emissions[0], []
        for row in emissions[1:]:
            ways = total[:, None] + self.order
            back.append(ways.argmax(axis=0))
            total = ways.max(axis=0) + row
        tags = [int(total.argmax())]
        for came in reversed(back):
            tags.append(int(came[tags[-1]]))
        return np.array(tags[::-1])

    def spans(self, text: bytes, scores: ShapeScores) -> list[Span]:
        """Byte spans of tagged secrets. A line in which no word could gain by a tag is all outside and needs no decoding."""
        words, shapes = text.split(), text.translate(SHAPE).split()
        if not words:
            return []
        emissions = self.emissions(words, shapes, scores)
        # The most that each tag's place in the order can add, and that ending a secret can.
        gains = self.order - self.order[OUTSIDE, OUTSIDE]
        begin, inside, leave = gains[:, BEGIN].max(), gains[BEGIN:, INSIDE].max(), max(0.0, gains[BEGIN:, OUTSIDE].max())
        hopeful = np.maximum(emissions[:, BEGIN] + begin, emissions[:, INSIDE] + inside) - emissions[:, OUTSIDE] + leave > 0
        if not hopeful.any():
            return []
        found, at, place = [], 0, 0
        for line in text.split(b"\n"):
            size = len(line.split())
            if hopeful[at : at + size].any():
                tags = self.best_tags(emissions[at : at + size])
                for tag, m in zip(tags, WORD.finditer(line)):
                    if tag == BEGIN:
                        found.append([place + m.start(), place + m.end()])
                    elif tag == INSIDE:
                        found[-1][1] = place + m.end()
            at, place = at + size, place + len(line) + 1
        return [(a, b, "tagged") for a, b in found]


Line = tuple[list[bytes], list[int], int]  # words, their tags, and the oddness of the document


def labelled_lines(text: bytes, reach: int) -> Iterator[Line]:
    """The words around the value of each pattern match, or around the middle of a text without one."""
    spans = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans = sorted(spans + [(a, b) for a, b, kind in pattern_spans(text) if kind != "assign"])
    places = np.array([m.span() for m in WORD.finditer(text)]).reshape(-1, 2)
    if not len(places):
        return
    words, tags, middles, end = text.split(), np.zeros(len(places), int), [], -1
    for a, b in spans:
        if a >= end:
            first, last = int(np.searchsorted(places[:, 1], a, "right")), int(np.searchsorted(places[:, 0], b, "left"))
            tags[first:last] = INSIDE
            tags[first] = BEGIN
            middles.append((first + last) // 2)
            end = b
    odd = oddness(sum(any(map(word.__contains__, DIGITS)) for word in words) / len(words))
    for p in middles or [len(words) // 2]:
        yield words[max(0, p - reach) : p + reach], tags[max(0, p - reach) : p + reach].tolist(), odd


def fit_tagger(sample: list[Line], how: Training = Training()) -> Tagger:
    """Fit the random field to labelled lines by gradient ascent of the tags' likelihood."""
    lines, documents = [(words, tags) for words, tags, _ in sample], [odd for *_, odd in sample]
    near = {w for words, tags in lines for k, w in enumerate(words) if any(tags[max(0, k - 1) : k + 2])}
    tagger = Tagger({w: k for k, w in enumerate(sorted(w for w in near if w.isalpha() or len(w) < 3), 1)})
    if not any(any(tags) for _, tags in lines):
        tagger.order[:, 1:] = FORBIDDEN
        return tagger
    count, longest = len(lines), max(len(w) for w, _ in lines)
    width = len(shape_features(b"a"))
    shape, before, after = np.zeros((count, longest, width), int), np.zeros((count, longest), int), np.zeros((count, longest), int)
    truth, real = np.zeros((count, longest), int), np.zeros((count, longest), bool)
    for k, (words, tags) in enumerate(lines):
        n = len(words)
        numbers = [tagger.words.get(w, 0) for w in words]
        shape[k, :n] = [shape_features(w.translate(SHAPE)) for w in words]
        if k % 2:  # half of the lines hide their neighbours, so that shapes must do alone
            before[k, 1:n], after[k, : n - 1] = numbers[:-1], numbers[1:]
        truth[k, :n], real[k, :n] = tags, True
    documents = np.array(documents)
    tables = [tagger.shape, tagger.before, tagger.after, tagger.document, tagger.order]
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in tables]
    wanted = np.eye(3)[truth] * real[:, :, None]
    previous = np.concatenate((np.zeros((count, 1), int), truth[:, :-1]), axis=1)
    pairs = np.zeros((3, 3))
    np.add.at(pairs, (previous[real], truth[real]), 1)
    tagger.order[OUTSIDE, INSIDE] = FORBIDDEN
    for step in range(1, how.steps + 1):
        scores = tagger.shape[shape].sum(axis=2) + tagger.before[before] + tagger.after[after] + tagger.document[documents][:, None]
        chance, moved = tag_chances(scores, tagger.order, real)
        miss = (wanted - chance) * real[:, :, None]
        slopes = [np.zeros_like(t) for t in tables]
        for column in range(width):
            np.add.at(slopes[0], shape[:, :, column], miss)
        np.add.at(slopes[1], before, miss)
        np.add.at(slopes[2], after, miss)
        np.add.at(slopes[3], documents, miss.sum(axis=1))
        slopes[4] = pairs - moved
        slopes[1][0] = slopes[2][0] = 0
        for table, slope, (mean, square) in zip(tables, slopes, moments):
            # Documents of a kind that the sample lacks should be judged like any other, so this feature stays weak.
            decay = 100 * how.decay if table is tagger.document else how.decay
            slope = slope / count - decay * np.where(table > FORBIDDEN / 2, table, 0)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            table += how.rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        tagger.order[OUTSIDE, INSIDE] = FORBIDDEN
    return tagger


def tag_chances(scores: np.ndarray, order: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: the chance of each tag at each word, and the expected number of each pair of tags."""
    add = partial(np.logaddexp.reduce)
    length = scores.shape[1]
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = order[OUTSIDE] + scores[:, 0]
    for t in range(1, length):
        came = add(forward[:, t - 1, :, None] + order, axis=1) + scores[:, t]
        forward[:, t] = np.where(real[:, t, None], came, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        goes = add(order + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(real[:, t + 1, None], goes, 0)
    total = add(forward[:, -1], axis=1)[:, None]
    chance = np.exp(forward + backward - total[:, :, None])
    both = forward[:, :-1, :, None] + order + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, :, None, None]
    moved = np.exp(both[real[:, 1:]]).sum(axis=0)
    moved[OUTSIDE] += chance[:, 0].sum(axis=0)
    return chance, moved


def train_tagger(docs: DataFrame, text_col: str = "text", how: Training = Training()) -> Tagger:
    """Fit the random field to a bounded sample of lines around the patterns' matches, and of lines without any.

    Texts and lines are chosen by their hashes among all, so neither the order
    of rows nor the number of a text's copies matters. Texts are read whole, in
    their tasks; only the chosen lines leave these.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text != ''").withColumn("name", F.xxhash64("text"))
    # The slow expression only sees texts that hold one of its words.
    telltale = reduce(or_, (F.contains(F.lower("text"), F.lit(word.decode())) for word in ASSIGN_WORDS))
    assigned = telltale & F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]")
    likely = assigned | F.contains("text", F.lit("AKIA")) | F.col("text").rlike("[0-9a-f]{24}")
    place = F.row_number().over(Window.partitionBy("likely").orderBy("name"))
    names = texts.select("name", likely.alias("likely")).distinct().withColumn("place", place).where(F.col("place") <= how.documents)
    # The first of all texts are among the first of both kinds.
    first = sorted(names.collect(), key=lambda r: r.name)
    wanted = [r.name for k, r in enumerate(first) if r.likely or k < how.documents]

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [line for text in as_bytes(batch.column("text")) for line in labelled_lines(text, how.line_words)]
            columns = zip(*found) if found else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["words", "tags", "odd"])

        kinds = pa.list_(pa.binary()), pa.list_(pa.int32()), pa.int32()
        return step

    lines = map_batches(texts.where(F.col("name").isin(wanted)).select("text"), make, "words array<binary>, tags array<int>, odd int").distinct()
    tagged, order = F.array_max("tags") > OUTSIDE, (F.xxhash64("words"), "words", "tags", "odd")
    parts = [lines.where(rows).orderBy(*order).limit(how.lines) for rows in (tagged, ~tagged)]
    return fit_tagger([(list(map(bytes, r.words)), r.tags, r.odd) for r in parts[0].union(parts[1]).collect()], how)


def all_spans(text: bytes, tagger: Tagger, scores: ShapeScores) -> list[Span]:
    """The patterns' spans and, outside of these, the tagged ones; in order, as byte places."""
    order = lambda span: (span[0], KINDS.index(span[2]))
    found, tagged = sorted(pattern_spans(text), key=order), tagger.spans(text, scores)
    starts, reached = [a for a, *_ in found], list(accumulate((b for _, b, _ in found), max, initial=0))
    return sorted(found + [s for s in tagged if reached[bisect_left(starts, s[1])] <= s[0]], key=order)


def in_characters(text: bytes, spans: list[Span]) -> list[Span]:
    """Byte spans as spans of code points."""
    if text.isascii() or not spans:
        return spans
    before = np.concatenate(([0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)))
    return [(int(before[a]), int(before[b]), kind) for a, b, kind in spans]


def find_secrets(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text: the id and ``spans``, an array of start, end (exclusive, in code points) and kind.

    Spans are in the order of their starts; null and empty texts have none.
    Rows with a null or repeated id are searched each on their own.
    """
    source = id_and_text(docs, id_col, text_col)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def make():
        scores = ShapeScores(tagger.shape)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            spans = [
                [{"start": a, "end": b, "kind": k} for a, b, k in in_characters(t, all_spans(t, tagger, scores))] for t in as_bytes(batch.column("text"))
            ]
            return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], [id_col, "spans"])

        return step

    return map_batches(source, make, f"{id_col} {source.schema['id'].dataType.simpleString()}, spans array<struct<start:long,end:long,kind:string>>")


def redact_secrets(docs: DataFrame, tagger: Tagger, text_col: str = "text", chars_col: str = "n_chars", mask: bytes = b"[SECRET]") -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``; all else is unchanged."""

    def make():
        scores = ShapeScores(tagger.shape)

        def clean(text: bytes) -> bytes:
            parts, end = [], 0
            for a, b, _ in all_spans(text, tagger, scores):
                if a >= end:
                    parts += [text[end:a], mask]
                end = max(end, b)
            return b"".join(parts) + text[end:] if parts else text

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            return with_texts(batch, [clean(t) for t in as_bytes(batch.column(text_col))], text_col, chars_col)

        return step

    return map_batches(docs, make, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets by kind, a digest of the patterns' spans, and all spans of every document."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, train_tagger(docs))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(text(F.filter("spans", lambda s: s["kind"] != "tagged")).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )
