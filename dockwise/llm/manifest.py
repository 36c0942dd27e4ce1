"""A Merkle tree over a dataset, with a witness for every row.

Each row is a leaf; the leaves of a group, in order, pair up to one subroot, and
the subroots of all groups pair up to the root.  A tree grows by appending nodes:
two neighbours of one height join, and every member's witness gains the sibling it
has just met.  Blocks of an aligned power of two grow in parallel, then their roots
are appended in turn, so no task holds more than one block.  Anyone who keeps the
root can check a row by its witness alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockwise.session import cut_lineage

ALONE, LEFT, RIGHT = b"\0", b"\1", b"\2"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of the values in order, each as ``-`` if null, else byte count, colon and value."""
    def field(c: Column | str) -> Column:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def parent(*children: bytes) -> bytes:
    """Digest of the children's digests, which are read as hexadecimal text."""
    return sha256("".join(c.hex() for c in children).encode()).digest()


class GrowingTree:
    """A tree that grows by appended nodes, and the witness of each of them so far.

    ``open`` holds the finished subtrees that wait for a sibling, highest first:
    height, digest and members.  A witness is one entry a level: ``ALONE``, or the
    side on which the sibling stands and its 32 bytes.
    """

    def __init__(self) -> None:
        self.open: list[tuple[int, bytes, list[bytearray]]] = []
        self.witnesses: list[bytearray] = []

    def append(self, digest: bytes) -> None:
        self.witnesses.append(bytearray())
        self._settle(0, digest, self.witnesses[-1:])

    def _settle(self, height: int, digest: bytes, members: list[bytearray]) -> None:
        while self.open and self.open[-1][0] == height:
            _, before, earlier = self.open.pop()
            for w in earlier:
                w += RIGHT + digest
            for w in members:
                w += LEFT + before
            height, digest, members = height + 1, parent(before, digest), earlier + members
        self.open.append((height, digest, members))

    def close(self, height: int = 0) -> bytes:
        """The root, ``height`` levels up at least; a node without a sibling rises alone."""
        while len(self.open) > 1 or self.open[0][0] < height:
            at, digest, members = self.open.pop()
            for w in members:
                w += ALONE
            self._settle(at + 1, parent(digest), members)
        return self.open[0][1]


def siblings(witness: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Side and digest of each entry; the digest is empty if the node stood alone."""
    at = 0
    while at < len(witness):
        side = witness[at:at + 1]
        end = at + 1 + 32 * (side != ALONE)
        yield side, witness[at + 1:end]
        at = end


def fold(digest: bytes, witness: bytes) -> bytes:
    """The root that a leaf and its witness lead to."""
    for side, other in siblings(witness):
        digest = parent(digest) if side == ALONE else parent(other, digest) if side == LEFT else parent(digest, other)
    return digest


def number(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``_place`` in their ``_group``, from 0, and its ``_size``, without sorting a group in one task."""
    ranged = nodes.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    fixed = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    group = Window.partitionBy("_group")
    earlier = F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (fixed.groupBy("_group", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
             .select("_group", "_part", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("_size")))
    return (fixed.join(parts, ["_group", "_part"]).withColumn("_place", F.col("_row") + F.col("_shift"))
            .drop("_part", "_row", "_shift"))


def grow(nodes: DataFrame, size: int, last: bool = False) -> DataFrame:
    """``nodes`` with the ``_subroot`` of their group, the ``_root`` of all groups, and the ``witness`` up to it.

    They hold ``_group``, ``_place``, ``_size`` and ``_digest``.  The roots of all
    blocks of ``size`` are the nodes of the next round, then those of all groups;
    ``last`` marks that final round.  Only rows of one block ever share a join key.
    """
    def block(rows: pa.Table) -> pa.Table:
        rows, tree = rows.sort_by("_place"), GrowingTree()
        for digest in rows["_digest"].to_pylist():
            tree.append(bytes.fromhex(digest))
        top = tree.close(size.bit_length() - 1 if rows["_size"][0].as_py() > size else 0).hex()
        return (rows.append_column("witness", pa.array(map(bytes, tree.witnesses), pa.binary()))
                .append_column("_top", pa.array([top] * len(rows), pa.string())))

    blocks = nodes.withColumn("_block", F.floor(F.col("_place") / size))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema) + ", witness binary, _top string"
    grown = cut_lineage(blocks.groupBy("_group", "_block").applyInArrow(block, schema))
    tops = grown.where(F.col("_place") % size == 0).select("_group", "_block", "_size", F.col("_top").alias("_digest"))
    if (grown.agg(F.max("_size")).first()[0] or 0) > size:
        above = grow(tops.withColumnRenamed("_block", "_place").withColumn("_size", F.ceil(F.col("_size") / size)), size, last)
        above = above.withColumnRenamed("_place", "_block")
    elif last:
        return grown.withColumn("_subroot", F.col("_top")).withColumnRenamed("_top", "_root").drop("_block")
    else:
        names = number(tops.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_digest"), "_name")
        above = grow(names, size, last=True).withColumns(
            {"_group": F.col("_name"), "_block": F.lit(0), "_subroot": F.col("_digest")})
    above = above.select("_group", "_block", F.col("witness").alias("_above"), "_subroot", "_root")
    return (grown.join(above, ["_group", "_block"]).withColumn("witness", F.concat("witness", "_above"))
            .drop("_above", "_block", "_top"))


def build_manifest(docs: DataFrame, keep: tuple[str, ...] = (), block: int = 1024) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``witness`` of each row, and the columns in ``keep``.

    Leaves stand by ``doc_id`` in the group of their ``lang``, nulls first; rows
    that share a ``doc_id`` stand by digest, so repeated rows are leaves of their
    own and the root does not depend on the order of the input.  A null is not an
    empty text.  An empty table has no root.  ``block``, a power of two, bounds the
    nodes that one task holds; it does not change the result.
    """
    # A prefix keeps the order and sets a missing group apart from an empty name.
    group = F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("_group")
    leaves = cut_lineage(docs.select("doc_id", *keep, group, record_digest(*FIELDS).alias("_digest")))
    return grow(number(leaves, "doc_id", "_digest"), block).select(
        "doc_id", *keep, F.col("_digest").alias("leaf"), F.col("_subroot").alias("subroot"), F.col("_root").alias("root"), "witness")


def check_witnesses(rows: DataFrame, digest: str) -> DataFrame:
    """``rows`` with ``proof_sha256``, ``folded_root`` and ``verified``: whether ``digest`` leads to ``root``.

    ``proof_sha256`` identifies the witness: the SHA-256 of its siblings as
    hexadecimal text.  A null digest is not verified.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            witnesses = batch.column("witness").to_pylist()
            proofs = [parent(*(other for _, other in siblings(w))).hex() for w in witnesses]
            folded = [d and fold(bytes.fromhex(d), w).hex() for d, w in zip(batch.column(digest).to_pylist(), witnesses)]
            same = [f == r for f, r in zip(folded, batch.column("root").to_pylist())]
            yield pa.record_batch([*batch.columns, pa.array(proofs, pa.string()), pa.array(folded, pa.string()), pa.array(same, pa.bool_())],
                                  [*batch.schema.names, "proof_sha256", "folded_root", "verified"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(check, schema + ", proof_sha256 string, folded_root string, verified boolean")
