"""A Merkle tree over all documents, which proves that a document is unchanged.

Every document is a leaf: the checksum of its columns.  The leaves of a language, by doc_id, form a tree in which eight
neighbours share a parent, the checksum of their checksums; the roots of the languages form another such tree on top.
The tree is built from below and stored as rows that name their parent.  A recursive query then climbs from every
leaf to the root and gathers the siblings on its way, which are the proof.

Digests are joined and hashed as lower-case hex text, and stored as bytes.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordflow.llm.storage import saved
from recordflow.llm.words import LETTERS_LOWER, LETTERS_UPPER
from recordflow.session import default_partitions

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 8
# So many levels are built at a time, from at most 8 ** 3 neighbours.
STRIDE = 3
NODE = pa.schema([("tree", pa.string()), ("level", pa.int32()), ("place", pa.int64()), ("size", pa.int64()), ("digest", pa.binary()), ("children", pa.binary())])
# The tree above the languages.  Names of the others are empty (no language) or begin with "=".
TOP = "*"

CLIMB = """
WITH RECURSIVE climb (row, step, parent, slot, folded, siblings) AS (
  SELECT row, 0, parent, slot, tampered, X'' FROM {leaves}
  UNION ALL
  SELECT c.row, c.step + 1, n.parent, n.slot,
         unhex(sha2(lower(hex(concat(substring(n.children, 1, 32 * c.slot), c.folded, substring(n.children, 32 * c.slot + 33)))), 256)),
         concat(substring(n.children, 1, 32 * c.slot), substring(n.children, 32 * c.slot + 33))
  FROM climb c JOIN {nodes} n ON c.parent = n.node)
SELECT * FROM climb LIMIT ALL
"""


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def checksum(text: Column) -> Column:
    """SHA-256 of a text, as bytes."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def leaf_digest(**changed: Column) -> Column:
    """Checksum of a document's columns: each is ``-`` if null, else its length in bytes, a colon, and the value."""
    fields = [changed.get(c, F.col(c)).cast("string") for c in FIELDS]
    return checksum(F.concat(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]))


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``row``, a unique number, and their ``place`` among the ``size`` rows of their ``tree`` by ``order``.

    Rows are sorted over all partitions, so no tree has to fit into one.  Only the number of rows per tree and partition is summed up.
    """
    ranged = rows.repartitionByRange(default_partitions(rows.sparkSession), "tree", *order).sortWithinPartitions("tree", *order)
    stored = saved(ranged.withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("row", 33).alias("part")
    runs = stored.groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return stored.withColumn("part", part).join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "shift")


def parent_of(level: Column) -> tuple[Column, Column]:
    """The parent of a node of ``level``, and the node's slot there; null for the last node of its tree."""
    above = F.struct("tree", (level + 1).cast("int").alias("level"), F.floor(F.col("place") / WIDTH).alias("place"))
    return F.when(F.col("size") > 1, above).alias("parent"), F.when(F.col("size") > 1, (F.col("place") % WIDTH).cast("int")).alias("slot")


def nodes_above(rows: pa.Table) -> pa.Table:
    """Up to three levels above at most 512 neighbours of one tree: tree, level, place, size, digest and children of each node."""
    rows = rows.sort_by("place")
    tree, level, place, size = (rows[c][0].as_py() for c in ("tree", "level", "place", "size"))
    digests, nodes = rows["digest"].to_pylist(), []
    for _ in range(STRIDE):
        if size == 1:
            break
        level, place, size = level + 1, place // WIDTH, -(-size // WIDTH)
        children = [b"".join(digests[i:i + WIDTH]) for i in range(0, len(digests), WIDTH)]
        digests = [sha256(c.hex().encode()).digest() for c in children]
        nodes += [(tree, level, place + i, size, *pair) for i, pair in enumerate(zip(digests, children))]
    return pa.Table.from_pylist([dict(zip(NODE.names, n)) for n in nodes], NODE)


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes above ``leaves`` (tree, place, size, digest), a few levels in each table, with node, parent and slot."""
    tables, below, top = [], leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest"), 0
    left = leaves.agg(F.max("size")).first()[0] or 0
    while left > 1:
        run = F.floor(F.col("place") / WIDTH ** STRIDE).alias("run")
        nodes = below.where("size > 1").groupBy("tree", run).applyInArrow(nodes_above, from_arrow_schema(NODE))
        tables.append(saved(nodes.select("*", F.struct("tree", "level", "place").alias("node"), *parent_of(F.col("level"))), "tree-levels"))
        top, left = top + STRIDE, -(-left // WIDTH ** STRIDE)
        below = tables[-1].where(F.col("level") == top).select(below.columns)
    return tables


def manifest(documents: DataFrame, tampered_text: Column | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id, leaf, subroot (of its language), root, proof_sha256, folded_root, verified.

    ``tampered_text`` stands for the text that is checked against the manifest (default: the text itself); ``folded_root`` is
    the root that follows from it and the siblings, so a changed document is not ``verified``.  Rows without doc_id come first,
    rows that share one are ordered by their checksum.  Without documents there are no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    tampered = leaf_digest() if tampered_text is None else leaf_digest(text=tampered_text)
    read = saved(documents.select("doc_id", tree, leaf_digest().alias("digest"), tampered.alias("tampered")), "leaves")
    leaves = in_order(read.withColumn("copy", F.monotonically_increasing_id()), ["doc_id", "digest", "copy"])
    leaves = saved(leaves.select("*", *parent_of(F.lit(0))), "placed-leaves")
    levels = build_levels(leaves)
    last = [rows.where("size = 1").select("tree", "digest") for rows in (leaves, *levels)]
    subroots = last[0]
    for rows in last[1:]:
        subroots = subroots.union(rows)
    tops = in_order(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("below"), "digest"), ["below"])
    tops = saved(tops.select("*", *parent_of(F.lit(0))), "subroots")
    top_levels = build_levels(tops)
    root = (top_levels[-1] if top_levels else tops).where("size = 1").select(hex_text(F.col("digest"))).first()
    links = tops.select(F.col("below").alias("tree"), F.col("parent").alias("top"), F.col("slot").alias("top_slot"))

    def linked(rows: DataFrame) -> DataFrame:
        """The last node of each tree gets its parent in the top tree."""
        return rows.join(links, "tree", "left").withColumns({
            "parent": F.coalesce("parent", "top"), "slot": F.coalesce("slot", "top_slot")}).drop("top", "top_slot")

    spark = documents.sparkSession
    nodes = spark.createDataFrame([], "node struct<tree:string,level:int,place:bigint>, parent struct<tree:string,level:int,place:bigint>, slot int, children binary")
    for rows in (*map(linked, levels), *top_levels):
        nodes = nodes.union(rows.select(*nodes.columns))
    climb = spark.sql(CLIMB, leaves=saved(linked(leaves).select("row", "parent", "slot", "tampered"), "climbing-leaves"), nodes=saved(nodes, "tree-nodes"))
    steps = F.sort_array(F.collect_list(F.struct("step", "siblings", "folded")))
    proofs = climb.groupBy("row").agg(steps.alias("steps")).select(
        "row", F.sha2(F.array_join(F.transform("steps", lambda s: hex_text(s["siblings"])), "").cast("binary"), 256).alias("proof_sha256"),
        hex_text(F.element_at("steps", -1)["folded"]).alias("folded_root"))
    root = F.lit(root[0] if root else None).cast("string")
    return (leaves.select("row", "doc_id", "tree", hex_text(F.col("digest")).alias("leaf")).join(proofs, "row")
            .join(tops.select(F.col("below").alias("tree"), hex_text(F.col("digest")).alias("subroot")), "tree")
            .select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which the capitals of every third text were lost."""
    lost = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", LETTERS_UPPER, LETTERS_LOWER)).otherwise(F.col("text"))
    return manifest(spark.read.parquet(f"{tables_dir}/documents.parquet"), lost)
