"""Fixity checks for web archive replicas using Merkle trees (Merkle, CRYPTO 1987).

Every byte of a replica belongs to exactly one leaf: a record or a corrupt segment. Leaves are
hashed in order into offset ranges by their start offset, ranges into regions, regions into files,
files into hash buckets, and buckets into a single root. Fan-out is at most a few thousand. An audit
compares the roots, then descends level by level only into nodes that differ between replicas.

A tree is a small table, so it can be built where the replica is stored and saved as a baseline.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    lpad,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from skyledger.llm.tables import stored
from skyledger.llm.warc import scan_warc
from skyledger.operators.joins import union_all
from skyledger.session import map_concurrently

RANGE_BYTES = 1 << 16
REGION_BYTES = 1 << 24
NUM_BUCKETS = 4096
# The levels below the root are bucket, file, region, range and leaf.
LEAF_DEPTH = 5


def build_merkle_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Merkle tree for a folder of WARC files, returning one row per node.

    Each node has a ``depth``, an ``address`` (its path from the root) and a ``digest``. Leaves also
    have the ``scan_warc`` columns. A missing or empty folder yields no nodes, and an empty file is
    treated as missing.
    """
    leaves = scan_warc(
        spark, folder, lambda segment: {"digest": segment.digest}, "digest binary"
    )
    start_offsets = (
        col("offset") - col("offset") % size for size in (REGION_BYTES, RANGE_BYTES, 1)
    )
    bucket = pmod(xxhash64("file"), lit(NUM_BUCKETS)).cast("string")
    address = array(
        bucket, "file", *(lpad(F.hex(start), 16, "0") for start in start_offsets)
    )
    levels = [stored(leaves.withColumn("address", address))]
    for depth in reversed(range(LEAF_DEPTH)):
        child = concat_ws("=", col("address")[depth], F.hex("digest"))
        digest = unhex(sha2(array_join(sort_array(collect_list(child)), "\n"), 256))
        levels.append(
            stored(
                levels[-1]
                .groupBy(_parent_address("address"))
                .agg(digest.alias("digest"))
            )
        )
    return union_all(
        nodes.withColumn("depth", lit(k)) for k, nodes in enumerate(levels[::-1])
    )


def audit_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Build a Merkle tree for each named replica folder and compare them with ``audit_trees``."""
    trees = map_concurrently(
        spark, lambda folder: build_merkle_tree(spark, folder), folders.values()
    )
    return audit_trees(dict(zip(folders, trees, strict=True)))


def audit_trees(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Report faults where two or more named replicas differ, or no rows if their roots match.

    Each row has ``replica``, ``file``, ``offset``, ``length``, ``record_id``, ``url`` and ``fault``:

    - ``damaged``: the bytes are not a record, or the record fails its length or digest check;
    - ``lost``: the file is missing an intact record present in at least half of the replicas.
      Offset and length refer to the intact copy in ``repair_from``, the first such replica by name;
    - ``unexpected``: an intact record present in fewer than half of the replicas.

    Records that only moved within their file are not faults, and duplicate records are counted
    individually. Corruption common to all replicas is not reported; use ``read_warc`` to find it.
    """
    leaves = find_mismatched_leaves(trees)
    replica_names = sorted(trees)
    record_columns = ("offset", "length", "record_id", "url")
    damaged = leaves.filter("NOT intact").selectExpr(
        "replica", "file", *record_columns, "'damaged' fault"
    )

    occurrence = row_number().over(
        Window.partitionBy("file", "digest", "replica").orderBy("offset")
    )
    intact = (
        leaves.filter("intact")
        .repartition("file", "digest")
        .withColumn("nth", occurrence)
    )
    copies = sort_array(collect_list(struct("replica", *record_columns))).alias(
        "copies"
    )
    records = intact.groupBy("file", "digest", "nth").agg(copies)
    has_quorum = 2 * F.size("copies") >= len(replica_names)
    repair_source = col("copies")[0]
    lost = records.filter(has_quorum).select(
        explode(array_except(lit(replica_names), "copies.replica")).alias("replica"),
        "file",
        *(repair_source[name].alias(name) for name in record_columns),
        lit("lost").alias("fault"),
        repair_source["replica"].alias("repair_from"),
    )
    unexpected = records.filter(~has_quorum).selectExpr(
        "file", "inline(copies)", "'unexpected' fault"
    )
    return union_all([damaged, lost, unexpected])


def find_mismatched_leaves(trees: Mapping[str, DataFrame]) -> DataFrame:
    """Return the leaves, tagged with ``replica``, that differ or are missing in any other tree."""
    nodes = union_all(
        tree.withColumn("replica", lit(name)) for name, tree in trees.items()
    )
    is_mismatch = (count("*") < len(trees)) | (F.min("digest") != F.max("digest"))
    frontier = nodes.filter("depth = 0")
    for depth in range(1, LEAF_DEPTH + 2):
        compared = frontier.groupBy(col("address").alias("branch")).agg(
            is_mismatch.alias("differs")
        )
        mismatched_branches = stored(compared.filter("differs").select("branch"))
        if mismatched_branches.isEmpty():
            return nodes.limit(0)
        join_key = (
            _parent_address("branch")
            if depth <= LEAF_DEPTH
            else col("address").alias("branch")
        )
        next_level = nodes.filter(col("depth") == min(depth, LEAF_DEPTH)).select(
            "*", join_key
        )
        frontier = next_level.join(mismatched_branches, "branch", "semi").drop("branch")
    return stored(frontier)


def _parent_address(name: str) -> Column:
    return F.slice("address", 1, F.size("address") - 1).alias(name)
