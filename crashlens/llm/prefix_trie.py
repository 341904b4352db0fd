"""The trie of conversation prefixes, and what sharing their work would save.

A node stands for every conversation that begins with the same turns. A
trainer or a server that handles a node's turns once instead of once per
conversation saves the repeated tokens. Most prefixes belong to one
conversation only; a count-min sketch of fixed size proves that for nearly all
of them, and their nodes are made where the conversation lies. Only prefixes
that others may share travel to be grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.text import map_batches
from crashlens.session import run_folder

#: The sketch has so many rows of counters, and so many counters a row for every prefix, up to a number that keeps it at 32 MB.
SKETCH_ROWS, CELLS_PER_PREFIX, MOST_CELLS = 4, 4, 1 << 26
#: Counters travel in pieces of so many bytes, eight counters a byte.
PIECE = 1024
#: Parents that this share of all conversations hangs on are looked up in a broadcast table, which then has at most so many rows.
HOT_PARENTS = 1000
#: Ids are joined to texts of so many before one task digests them in order.
IDS_PER_TEXT = 1000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
TURNS = "array<struct<role:string,text:string>>"


def gathered(messages: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, its roles and texts in the order of ``turn``.

    A null turn comes first; equal ones are ordered by role and text, and
    repeated rows are repeated turns. Null roles and texts are empty. Rows
    without an id belong to no conversation and are left out.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    turns = F.sort_array(F.collect_list(turn))
    said = messages.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id"))
    return said.agg(F.transform(turns, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def prefix_keys(conversations: DataFrame) -> DataFrame:
    """A 128-bit key of every prefix of every conversation, from the empty one on, and the bytes of its last text."""

    def keys_of(turns: list[dict]) -> tuple[list[bytes], list[int]]:
        key = bytes(16)
        keys, sizes = [key], [0]
        for turn in turns or ():
            role, text = ((turn[c] or "").encode("utf-8", "replace") for c in ("role", "text"))
            key = hashlib.blake2b(b"%b%d:%b%b" % (key, len(role), role, text), digest_size=16).digest()
            keys.append(key)
            sizes.append(len(text))
        return keys, sizes

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, sizes = zip(*map(keys_of, batch.column("turns").to_pylist()))
        columns = [batch.column("conv_id"), pa.array(keys, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "keys", "sizes"])

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns").cast(TURNS).alias("turns"))
    return map_batches(turns, lambda: step, "conv_id long, keys array<binary>, sizes array<long>")


class Sketch:
    """A count-min sketch whose counters tell none, one and more apart, a bit each for one and for more."""

    def __init__(self, width: int):
        self.width = width
        self.once, self.more = (np.zeros(width * SKETCH_ROWS // 8, np.uint8) for _ in range(2))

    def cells(self, keys: pa.Array) -> np.ndarray:
        """The counters of each key, one in every row of the sketch."""
        halves = np.frombuffer(b"".join(keys.to_pylist()), "<u8").reshape(-1, 2)
        rows = np.arange(SKETCH_ROWS, dtype=np.uint64)
        return ((halves[:, :1] + rows * halves[:, 1:]) % np.uint64(self.width) + rows * np.uint64(self.width)).astype(np.int64)

    def add(self, keys: pa.Array) -> None:
        cells, times = np.unique(self.cells(keys), return_counts=True)
        self._set(self.more, cells[(times > 1) | self._get(self.once, cells)])
        self._set(self.once, cells)

    def shared(self, keys: pa.Array) -> np.ndarray:
        """Whether the estimate of each key, the least of its counters, is above one."""
        return self._get(self.more, self.cells(keys)).all(axis=1)

    @staticmethod
    def _get(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return (bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)

    @staticmethod
    def _set(bits: np.ndarray, cells: np.ndarray) -> None:
        if len(cells):
            places, starts = np.unique(cells >> 3, return_index=True)
            bits[places] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & 7).astype(np.uint8), starts)


def sketch_of(paths: DataFrame, width: int) -> np.ndarray:
    """The bits for "more than one" of the sketch of all prefixes.

    Tasks send the pieces of their sketches that hold anything, which other
    tasks merge; their number depends on the sketch's size, not on the data.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(width)
        for batch in batches:
            if batch.num_rows:
                sketch.add(batch.column("keys").flatten())
        once, more = (bits.reshape(-1, PIECE) for bits in (sketch.once, sketch.more))
        filled = np.flatnonzero(once.any(axis=1))
        for some in np.array_split(filled, len(filled) // 1000 + 1):
            columns = [pa.array(some), *(pa.array([bits[k].tobytes() for k in some], pa.binary()) for bits in (once, more))]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "once", "more"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([more.tobytes()], pa.binary())], ["piece", "more"])
        piece = once = more = None
        for batch in batches:
            for k, *bits in zip(*(c.to_pylist() for c in batch.columns)):
                one, two = (np.frombuffer(b, np.uint8) for b in bits)
                if k == piece:
                    once, more = once | one, more | two | once & one
                else:
                    if piece is not None:
                        yield row()
                    piece, once, more = k, one, two
        if piece is not None:
            yield row()

    parts = paths.select("keys").mapInArrow(count, "piece long, once binary, more binary")
    merged = parts.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, "piece long, more binary")
    bits = np.zeros((width * SKETCH_ROWS // 8 // PIECE, PIECE), np.uint8)
    for piece, more in merged.toLocalIterator():
        bits[piece] = np.frombuffer(more, np.uint8)
    return bits.reshape(-1)


def screened(paths: DataFrame, width: int, more: np.ndarray) -> DataFrame:
    """Only the prefixes that other conversations may share.

    Returns ``conv_id``, ``turns`` (their number), ``alone`` (the first depth
    whose prefix is this conversation's only, or one more than ``turns``), and
    for the depths before it ``keys`` and ``upto``, the bytes before each depth.
    """
    bits = paths.sparkSession.sparkContext.broadcast(more)

    def make():
        sketch = Sketch(8 * PIECE)
        sketch.width, sketch.more = width, bits.value

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys = batch.column("keys")
            shared = sketch.shared(keys.flatten())
            ends = np.cumsum(keys.value_lengths().to_numpy())
            rows = []
            for own, sizes, end in zip(keys.to_pylist(), batch.column("sizes").to_pylist(), ends):
                single = np.flatnonzero(~shared[end - len(own) + 1 : end])
                alone = int(single[0]) + 1 if len(single) else len(own)
                rows.append((len(own) - 1, alone, own[:alone], np.concatenate(([0], np.cumsum(sizes[:alone])))))
            turns, alone, kept, upto = zip(*rows)
            columns = [pa.array(turns), pa.array(alone), pa.array(kept, pa.list_(pa.binary())), pa.array(upto, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", "turns", "alone", "keys", "upto"])

        return step

    return map_batches(paths, make, "conv_id long, turns long, alone long, keys array<binary>, upto array<long>")


def ordered_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each key's ids in ascending order, joined by commas: ``key`` and ``digest``.

    ``members`` has ``key`` and ``conv_id``. Many tasks join the ids of one key
    to texts; one reads these texts in order, a batch at a time.
    """

    def join_ids(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, ids = (c.to_pylist() for c in batch.columns)
        starts = [k for k in range(len(keys)) if not k or keys[k] != keys[k - 1]]
        starts = [s for a, b in zip(starts, [*starts[1:], len(keys)]) for s in range(a, b, IDS_PER_TEXT)]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(keys)])]
        return pa.RecordBatch.from_arrays([pa.array([keys[s] for s in starts], pa.binary()), pa.array([ids[s] for s in starts]), pa.array(texts)], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if own == key:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = own, hashlib.sha256(ids.encode())
            if done:
                yield rows(done)
        if state:
            yield rows([(key, state.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        keys, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests)], ["key", "digest"])

    in_order = members.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    texts = map_batches(in_order, lambda: join_ids, "key binary, first long, ids string")
    return texts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, digest string")


def with_owned_depths(paths: DataFrame) -> DataFrame:
    """Add ``owned``, the depth from which on a conversation is the smallest member of its nodes, and ``leaf``.

    The smallest member of a node is so for all nodes below it on its own path,
    so one depth tells all. ``leaf`` is set if it is the smallest member of a
    node without children.
    """
    at = F.posexplode("keys").alias("depth", "key")
    nodes = paths.select("conv_id", "turns", at).groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("turns").alias("deepest"))
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned"), F.max(F.expr("deepest = depth")).alias("leaf"))
    return paths.join(owners, "conv_id", "left").withColumns(
        {"owned": F.coalesce(F.col("owned").cast("long"), "alone"), "leaf": F.coalesce("leaf", F.lit(False)) | F.expr("alone <= turns")}
    )


def shared_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of all prefixes that were not proved to be one conversation's.

    Everything that a node tells about the nodes below it is a sum over its
    members: each leaf and each text counted once is counted by its smallest
    member, so no level has to wait for the next.
    """
    member = F.expr("""inline(transform(sequence(0L, alone - 1), d -> struct(
        keys[int(d)] AS key, d AS depth, upto[int(greatest(owned, d))] - upto[int(d)] AS saved, turns > d AND owned <= d + 1 AS has_child,
        turns = d AS ends, IF(owned = d AND d > 0, keys[int(d - 1)], NULL) AS parent_key)))""")
    return (
        paths.select("conv_id", "leaf", member)
        .groupBy("key", "depth")
        .agg(
            F.min(F.struct("conv_id", "parent_key")).alias("smallest"),
            F.count("*").alias("n_convs"),
            F.count_if("has_child").alias("n_children"),
            F.count_if("leaf").alias("n_leaves"),
            F.sum("saved").alias("saved_tokens"),
            F.count_if("ends").alias("n_ends"),
        )
        .select("key", "depth", "smallest.*", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
    )


def with_parents(nodes: DataFrame, named: DataFrame, n_conversations: int) -> DataFrame:
    """Turn ``parent_key`` into ``parent_conv_id``; without a key, the parent is the node's own conversation's.

    A third of all conversations may have one parent. Such parents are few and
    are broadcast; the others are joined by key.
    """
    hot = F.expr(f"(n_children - 1) * {HOT_PARENTS} >= {n_conversations}")
    parents = named.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"), hot.alias("hot"))
    hot, others = F.broadcast(parents.where("hot").drop("hot")), parents.where("NOT hot").drop("hot")
    own = nodes.where("parent_key IS NULL").withColumn("parent_conv_id", F.expr("IF(depth > 0, conv_id, NULL)"))
    rest = nodes.where("parent_key IS NOT NULL")
    return own.unionByName(rest.join(hot, "parent_key")).unionByName(rest.join(hot, "parent_key", "left_anti").join(others, "parent_key")).drop("parent_key")


def trie_of(conversations: DataFrame) -> DataFrame:
    """The trie of conversations that ``gathered`` returned, or of others with distinct ``conv_id`` and ``turns``.

    One row per node: ``conv_id``, its smallest member; ``depth``, its number
    of turns; ``parent_conv_id``; ``n_convs``, its members; ``n_children``;
    ``n_leaves``, the nodes without children in its subtree, itself included;
    ``saved_tokens``, the bytes of text in its subtree that are repeats; and
    ``ends_sha256``, a digest of the members that end there. A conversation
    without turns is a member of the root alone; without any conversation there
    is no node. One conversation is read by one task.
    """
    spark, folder = conversations.sparkSession, run_folder(conversations.sparkSession, "prefix-trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keys = stored(prefix_keys(conversations), "keys")
    n_conversations, n_prefixes = keys.agg(F.count("*"), F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()
    width = max(8 * PIECE, min(MOST_CELLS, 1 << (CELLS_PER_PREFIX * n_prefixes).bit_length()))
    paths = stored(with_owned_depths(screened(keys, width, sketch_of(keys, width))), "paths")
    shared = stored(shared_nodes(paths), "nodes")

    ends = ordered_digests(paths.where("alone > turns").select(F.expr("keys[int(turns)]").alias("key"), "conv_id"))
    nodes = shared.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_MEMBERS)))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared_part = with_parents(nodes.drop("key", "digest", "n_ends"), shared, n_conversations).select(columns)

    tails = paths.where("alone <= turns").select("conv_id", F.col("alone").alias("depth"), "turns", F.expr("IF(owned = alone, keys[int(alone - 1)], NULL)").alias("parent_key"))
    below = F.expr(f"""inline(transform(sequence(depth, turns), d -> struct(d AS depth, IF(d = depth, parent_conv_id, conv_id) AS parent_conv_id,
        1L AS n_convs, IF(d < turns, 1L, 0L) AS n_children, 1L AS n_leaves, 0L AS saved_tokens, IF(d < turns, '{NO_MEMBERS}', digest) AS ends_sha256)))""")
    single = with_parents(tails, shared, n_conversations).withColumn("digest", F.sha2(F.col("conv_id").cast("string"), 256))
    return shared_part.unionByName(single.select("conv_id", below).select(columns))


def prefix_trie(messages: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The trie of the conversations in a table of ``turn``, ``role`` and ``text`` rows; see ``gathered`` and ``trie_of``."""
    return trie_of(gathered(messages, id_col))
