"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. Pieces
are placed online by best fit with bounded space: each goes to the open
sequence that it fills best, a fixed number of sequences is open at a time, and
the fullest closes first. Each partition packs its own documents, so nothing is
shuffled and memory doesn't grow with the corpus.
"""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from crashlens.llm.text import as_bytes, id_and_text, map_batches, read_table

BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
END = (0).to_bytes(4, "little")
REMEMBERED_BYTES = 60_000_000


PROBE = "Two wörds, ÉTÉ. It's 42% (ok)"


class ByteLetters(dict):
    """The characters by which a byte-level vocabulary spells each letter."""

    def __missing__(self, code: int) -> str:
        self[code] = BYTES.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordTokens(dict):
    """Token ids of single words as little-endian 32-bit numbers, each word tokenised once per task.

    For byte-level tokenizers that ignore case and white space and keep letters
    apart from all else: a text's ids are then those of its words in a row.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, ByteLetters()
        self.held = 0
        if self.of(PROBE.encode()) != self.encoded(PROBE):
            raise ValueError("this tokenizer doesn't ignore case and white space")

    def encoded(self, text: str) -> bytes:
        return b"".join(n.to_bytes(4, "little") for n in self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: bytes) -> bytes:
        if word[-1:] in b".," and len(word) > 1 and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode("utf-8", "replace")
            if text.isalpha() and max(text) < "\u0100":  # Latin letters need no splitting or normal form
                spelled = text.lower().translate(self.letters)
                ids = b"".join(token.id.to_bytes(4, "little") for token in self.model.tokenize(spelled))
            else:
                ids = self.encoded(text)
        self[word] = ids
        self.held += len(word) + len(ids) + 150
        return ids

    def of(self, text: bytes) -> bytes:
        if self.held > REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        return b"".join(map(self.__getitem__, text.split()))


class OpenSequences:
    """Best fit among at most ``most`` open sequences; a bit of ``spaces`` is set for each free space that one has."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.spaces, self.open, self.started = 0, 0, 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        sequences = self.by_space[space]
        number = sequences.pop()
        if not sequences:
            self.spaces ^= 1 << space
        self.open -= 1
        return number

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens, from 1 to ``length``."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, number = self.length, self.started
            self.started += 1
        if space > size:
            self.by_space[space - size].append(number)
            self.spaces |= 1 << (space - size)
            self.open += 1
        return number, self.length - space


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, open_sequences: int = 4096) -> DataFrame:
    """Tokenise and pack all documents; ``tokenizer`` is the path of a tokenizer's JSON file.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``ids`` (little-endian unsigned 32-bit token
    ids), ``sequence_id`` and ``offset`` (its place there). A document ends with
    id 0, so a null or empty text is a piece of one token. Pieces of a sequence
    follow each other without a gap. Rows with a null or repeated id are packed
    like any other.
    """
    source = id_and_text(docs, id_col, text_col)
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def make():
        tokens, bins = WordTokens(definition), OpenSequences(length, open_sequences)
        first = TaskContext.get().partitionId() << 36

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, pieces = [], []
            for row, text in enumerate(as_bytes(batch.column("text"))):
                ids = tokens.of(text) + END
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    rows.append((row, piece, at // 4))
                    pieces.append(ids[at : at + 4 * length])
            places = [(0, 0)] * len(pieces)
            for k in sorted(range(len(pieces)), key=lambda k: -len(pieces[k])):
                places[k] = bins.place(len(pieces[k]) // 4)
            row, piece, start = zip(*rows)
            number, offset = zip(*places)
            return pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(pieces, pa.binary())]
                + [pa.array([first + n for n in number], pa.int64()), pa.array(offset, pa.int64())],
                [id_col, "piece", "start", "ids", "sequence_id", "offset"],
            )

        return step

    kind = source.schema["id"].dataType.simpleString()
    return map_batches(source, make, f"{id_col} {kind}, piece int, start long, ids binary, sequence_id long, offset long")


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document is packed, with its length and a checksum of its token ids."""
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pack(read_table(spark, folder, "documents"), word_tokenizer()).select(
        "doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
