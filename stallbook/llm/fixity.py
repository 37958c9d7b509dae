"""Fixity (integrity) audits of replicated WARC files using Merkle trees (Merkle 1987).

Every record is hashed. A leaf hashes, in order, the offsets and digests of the records that start in its byte range,
and each internal node hashes its children. The ranges are fixed, so all replicas' trees have the same structure.
An audit compares the roots and descends only where they differ. After a single pass to build the trees, its cost
scales with the amount of corruption rather than the size of the archive.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.llm.warc import iter_records
from stallbook.operators.merge import union_by_name
from stallbook.session import rebalance_for_write, materialize_as_parquet

# Bytes covered by a node at each level, from the leaves up. Records are level 0, and the root is above the last level.
RANGE_BYTES = (1 << 16, 1 << 22)

_NODE_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("level", pa.int32()),
        ("offset", pa.int64()),
        ("parent", pa.int64()),
        ("digest", pa.binary()),
        ("n_records", pa.int64()),
        ("is_sound", pa.bool_()),
        ("record_id", pa.string()),
        ("url", pa.string()),
    ]
)


@dataclass(frozen=True)
class AuditResult:
    """The result of a replica audit.

    Attributes:
        files: one row per `replica` and per `file` in any replica, with the hex `root` digest (null if the file is
            absent), `n_records` and `roots_agree`. Roots can differ without any fault if records were reordered.
        faults: `replica`, `file`, `offset`, `record_id`, `url` and the `fault` type: `damaged` (the record fails its
            length or digest check), `altered` (it passes but differs from the canonical copy), `missing` (the offset
            comes from another replica), `surplus` (present in fewer than half of the replicas) or `unreadable`
            (bytes that cannot be parsed as a record).
        visited: `file`, `level` and `offset` of the nodes expanded during traversal.
    """

    files: DataFrame
    faults: DataFrame
    visited: DataFrame

    def report(self) -> DataFrame:
        """Join each fault to its file summary. Files without faults get one row with a null `fault`."""
        return self.files.join(self.faults, ["replica", "file"], "left")


def build_merkle_trees(
    files_df: DataFrame, range_bytes: Sequence[int] = RANGE_BYTES
) -> DataFrame:
    """Return the nodes of each file's Merkle tree. They can be saved and used in place of the files in later audits.

    Null or empty content produces a root with no records. Only `file` and `content` are read.

    Args:
        files_df: `file` and `content`, as returned by `read_warc_files`. File names must be unique and non-null.
        range_bytes: byte range size for each level, in ascending order. Each must be a multiple of the previous one.
    """

    def build_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(*batch.columns, strict=True):
                nodes = _build_tree(content.as_py() or b"", range_bytes)
                yield pa.RecordBatch.from_pylist(
                    [node | {"file": file_name.as_py()} for node in nodes], _NODE_SCHEMA
                )

    return files_df.select("file", "content").mapInArrow(
        build_node_batches, from_arrow_schema(_NODE_SCHEMA)
    )


def audit_replicas(
    trees: Mapping[str, DataFrame], range_bytes: Sequence[int] = RANGE_BYTES
) -> AuditResult:
    """Compare the Merkle trees of any number of replicas and locate faulty records.

    Records are matched by id, so those merely shifted by corruption are not reported; duplicate ids are matched in
    offset order. The canonical copy of a record is chosen by validity, then vote count, then replica order.
    Records that fail their digest check are reported even if all replicas agree. Empty input gives empty results.

    Args:
        trees: maps each replica name to its `build_merkle_trees` output, built with the same `range_bytes`.
    """
    replica_names = list(trees)
    all_trees_df = union_by_name(
        tree_df.withColumn("replica", F.lit(name)) for name, tree_df in trees.items()
    )
    nodes_df = materialize_as_parquet(
        rebalance_for_write(all_trees_df).sortWithinPartitions(
            "level", "file", "offset"
        )
    )
    root_level = len(range_bytes) + 1
    children_df = roots_df = nodes_df.where(F.col("level") == root_level)
    visited_dfs = []
    for level in reversed(range(root_level)):
        comparison_df = children_df.groupBy("file", "level", "offset").agg(
            (_replicas_agree(len(replica_names)) & F.bool_and("is_sound")).alias(
                "is_fine"
            )
        )
        visited_dfs.append(
            materialize_as_parquet(
                comparison_df.where(~F.col("is_fine")).drop("is_fine")
            )
        )
        parents_df = visited_dfs[-1].select("file", F.col("offset").alias("parent"))
        children_df = nodes_df.where(F.col("level") == level).join(
            parents_df, ["file", "parent"], "left_semi"
        )
    return AuditResult(
        _compare_file_roots(roots_df, replica_names),
        _find_faulty_records(children_df, replica_names),
        union_by_name(visited_dfs),
    )


def _build_tree(content: bytes, range_bytes: Sequence[int]) -> Iterator[dict]:
    """Yield a file's nodes level by level. Each hash includes the level so a node cannot be mistaken for a record."""
    nodes = [
        {
            "level": 0,
            "offset": offset,
            "digest": hashlib.sha256(b"\0" + data).digest(),
            "n_records": 1,
        }
        | {"is_sound": is_valid, "record_id": record_id, "url": url}
        for offset, data, record_id, url, is_valid in iter_records(content)
    ]
    for level, size in enumerate([*range_bytes, None], start=1):
        for node in nodes:
            node["parent"] = node["offset"] // size * size if size else 0
        yield from nodes
        nodes = [
            _build_parent_node(level, offset, list(group))
            for offset, group in groupby(nodes, lambda node: node["parent"])
        ]
    yield from nodes or [_build_parent_node(len(range_bytes) + 1, 0, [])]


def _build_parent_node(level: int, offset: int, children: Sequence[dict]) -> dict:
    serialized_children = b"".join(
        child["offset"].to_bytes(8) + child["digest"] for child in children
    )
    return {
        "level": level,
        "offset": offset,
        "digest": hashlib.sha256(bytes([level]) + serialized_children).digest(),
        "n_records": sum(child["n_records"] for child in children),
        "is_sound": all(child["is_sound"] for child in children),
    }


def _replicas_agree(n_replicas: int) -> Column:
    return (F.count("*") == n_replicas) & (F.min("digest") == F.max("digest"))


def _expand_per_replica(df: DataFrame, replica_names: Sequence[str]) -> DataFrame:
    """Explode to one row per `replica`, with `own` set to that replica's entry in `copies`, or null if it has none."""
    exploded_df = df.withColumn("replica", F.explode(F.lit(list(replica_names))))
    return exploded_df.withColumn(
        "own",
        F.get(F.filter("copies", lambda copy: copy["replica"] == F.col("replica")), 0),
    )


def _compare_file_roots(roots_df: DataFrame, replica_names: Sequence[str]) -> DataFrame:
    copies = F.collect_list(F.struct("replica", "digest", "n_records")).alias("copies")
    files_df = roots_df.groupBy("file").agg(
        copies, _replicas_agree(len(replica_names)).alias("roots_agree")
    )
    return _expand_per_replica(files_df, replica_names).select(
        "replica",
        "file",
        F.lower(F.hex("own.digest")).alias("root"),
        F.zeroifnull("own.n_records").alias("n_records"),
        "roots_agree",
    )


def _find_faulty_records(
    records_df: DataFrame, replica_names: Sequence[str]
) -> DataFrame:
    """Classify faults among the records of mismatched leaves. Each record has at most one copy per replica."""
    occurrence_window = Window.partitionBy("file", "record_id", "replica").orderBy(
        "offset"
    )
    copies_df = (
        records_df.repartition("file", "record_id")
        .withColumn("occurrence", F.row_number().over(occurrence_window))
        .groupBy("file", "record_id", "occurrence")
        .agg(
            F.collect_list(
                F.struct("replica", "offset", "url", "digest", "is_sound")
            ).alias("copies")
        )
    )

    def build_rank_key(copy: Column) -> Column:
        votes = F.size(
            F.filter("copies", lambda other: other["digest"] == copy["digest"])
        )
        replica_priority = -F.array_position(
            F.lit(list(replica_names)), copy["replica"]
        )
        return F.struct(copy["is_sound"], votes, replica_priority, copy.alias("copy"))

    canonical_copy = F.array_max(F.transform("copies", build_rank_key))["copy"]
    replica_copy = F.col("own")
    is_unreadable = F.col("record_id").isNull()
    is_minority = 2 * F.size("copies") < len(replica_names)
    fault = (
        F.when(replica_copy.isNull(), F.when(~is_unreadable & ~is_minority, "missing"))
        .when(is_unreadable, "unreadable")
        .when(~replica_copy["is_sound"], "damaged")
        .when(is_minority, "surplus")
        .when(replica_copy["digest"] != F.col("right.digest"), "altered")
    )
    classified_df = _expand_per_replica(
        copies_df.withColumn("right", canonical_copy), replica_names
    ).select(
        "replica",
        "file",
        F.coalesce("own.offset", "right.offset").alias("offset"),
        "record_id",
        "right.url",
        fault.alias("fault"),
    )
    return classified_df.where(F.col("fault").isNotNull())
