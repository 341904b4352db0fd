"""Fill-in-the-middle training texts, cut and put together as compressed frames.

A text is cut in three at two places that its id decides, and its middle moves
to the end, behind marks that tell the parts apart. A model trained on such
texts learns to write what belongs between a given beginning and end. Texts
travel as compressed frames (``framed_text``): only the frames that hold a cut
are decompressed, all others move as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.framed_text import FrameCodec, Framed
from crashlens.llm.text import as_bytes, id_and_text, map_batches, read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FRAMES = "frames array<binary>, ends array<long>"


@dataclass(frozen=True)
class Shares:
    """How many of 100 texts are rearranged, and how many of 100 rearranged ones begin with their suffix."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1


def framed_columns(texts: Iterable[Framed]) -> list[pa.Array]:
    frames, ends = zip(*texts)
    return [pa.array(frames, pa.list_(pa.binary())), pa.array(ends, pa.list_(pa.int64()))]


def framed_texts_of(batch: pa.RecordBatch) -> Iterable[Framed]:
    return map(Framed, batch.column("frames").to_pylist(), batch.column("ends").to_pylist())


def framed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as compressed frames: the id, ``frames`` and ``ends``, the code points up to each frame's end.

    Write the result as a table to cut the same texts again later, with other
    shares or another seed, without reading them whole. A null or empty text
    has no frames.
    """
    source = id_and_text(docs, id_col, text_col)

    def make():
        codec = FrameCodec()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [codec.store(t.decode("utf-8", "replace")) for t in as_bytes(batch.column("text"))]
            return pa.RecordBatch.from_arrays([batch.column("id"), *framed_columns(texts)], [id_col, "frames", "ends"])

        return step

    return map_batches(source, make, f"{id_col} {source.schema['id'].dataType.simpleString()}, {FRAMES}")


def rearranged(text: Framed, key: object, shares: Shares, codec: FrameCodec, marks: dict[str, Framed]) -> tuple[str, int | None, int | None, Framed]:
    """Form, lengths of prefix and middle, and the new text of one document.

    A text that contains one of the marks stays plain, so that every other one can be restored.
    """
    n = text.units
    digest = hashlib.sha256(f"{shares.seed}:{'' if key is None else key}".encode()).hexdigest()
    one, two, form, order = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not n or form % 100 >= shares.rearranged or codec.places(text, MARKS):
        return PLAIN, None, None, text
    start, end = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = codec.part(text, 0, start), codec.part(text, start, end), codec.part(text, end, n)
    if order % 100 < shares.suffix_first:
        form, parts = SUFFIX_FIRST, (marks[SUFFIX], suffix, marks[PREFIX], prefix)
    else:
        form, parts = PREFIX_FIRST, (marks[PREFIX], prefix, marks[SUFFIX], suffix)
    return form, start, end - start, codec.joined(*parts, marks[MIDDLE], middle)


def restored(text: Framed, form: str, codec: FrameCodec) -> Iterable[str]:
    """The original of a text that ``rearranged`` made, in pieces, from the text and its form alone."""
    if form == PLAIN:
        return codec.read(text)
    at = codec.places(text, MARKS)
    ends = sorted([*at.values(), text.units])
    spans = ((at[m] + len(m), ends[ends.index(at[m]) + 1]) for m in (PREFIX, MIDDLE, SUFFIX))
    return (piece for start, end in spans for piece in codec.read(text, start, end))


def fill_in_middle(texts: DataFrame, shares: Shares = Shares(), id_col: str = "doc_id") -> DataFrame:
    """Rearrange the texts that ``framed_texts`` returned.

    Returns per row the id, ``n`` (code points), ``form`` (``plain``, ``psm``
    or ``spm``), ``prefix_chars`` and ``middle_chars`` (null for plain texts)
    and the new text as ``frames`` and ``ends``; ``plain_texts`` decompresses
    them. The cuts depend on the id alone: rows with equal ids and texts give
    equal results, and a null id counts as an empty one.
    """

    def make():
        codec = FrameCodec()
        marks = {m: codec.store(m) for m in MARKS}

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = list(framed_texts_of(batch))
            forms, prefixes, middles, made = zip(*(rearranged(t, key, shares, codec, marks) for key, t in zip(batch.column(id_col).to_pylist(), texts)))
            columns = [pa.array([t.units for t in texts]), pa.array(forms), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())]
            return pa.RecordBatch.from_arrays([batch.column(id_col), *columns, *framed_columns(made)], names)

        return step

    names = [id_col, "n", "form", "prefix_chars", "middle_chars", "frames", "ends"]
    schema = f"{id_col} {texts.schema[id_col].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, {FRAMES}"
    return map_batches(texts.select(id_col, "frames", "ends"), make, schema)


def plain_texts(texts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The id and the decompressed ``text`` of every framed text, as a trainer reads it."""

    def make():
        codec = FrameCodec()
        return lambda batch: pa.RecordBatch.from_arrays(
            [batch.column(id_col), pa.array(["".join(codec.read(t)) for t in framed_texts_of(batch)], pa.string())], [id_col, "text"]
        )

    return map_batches(texts.select(id_col, "frames", "ends"), make, f"{id_col} {texts.schema[id_col].dataType.simpleString()}, text string")


def digests(texts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Checksums of rearranged texts and of the originals restored from them, read frame by frame."""

    def digest(pieces: Iterable[str]) -> str:
        state = hashlib.sha256()
        for piece in pieces:
            state.update(piece.encode())
        return state.hexdigest()

    def make():
        codec = FrameCodec()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            made = list(framed_texts_of(batch))
            output = pa.array([digest(codec.read(t)) for t in made])
            original = pa.array([digest(restored(t, form, codec)) for t, form in zip(made, batch.column("form").to_pylist())])
            return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), output, original], [*kept, "output_sha256", "restored_sha256"])

        return step

    kept = [id_col, "n", "form", "prefix_chars", "middle_chars"]
    kind = texts.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return map_batches(texts, make, schema)


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with checksums of the result and of the text restored from it."""
    return digests(fill_in_middle(framed_texts(read_table(spark, folder, "documents"))))
