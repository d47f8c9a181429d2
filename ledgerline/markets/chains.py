"""Tamper-evident hash chains for historical records.

A block's hash is the SHA-256 of its payload, a hyphen and the previous block's hash.
"""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.values import is_true
from ledgerline.operators.ordering import with_group_position, with_previous
from ledgerline.operators.schemas import union_all
from ledgerline.session import materialise, stored, get_parallelism, new_work_folder
from ledgerline.sources.warehouse import Warehouse

GENESIS = "Genesis Block"
BLOCKS_PER_PART = 500_000
PARTS_PER_PASS = 20
ENTRY_COLUMNS = ["chain", "sequence", "payload"]
BLOCK_KEY = ["chain", "block_no"]
LINK_SCHEMA = "block_no bigint, previous_hash string, block_hash string"


def store_chains(
    entries: DataFrame,
    warehouse: Warehouse,
    table: str,
    blocks_per_part: int = BLOCKS_PER_PART,
    parts_per_pass: int = PARTS_PER_PASS,
) -> DataFrame:
    """Hash ``entries`` (``chain``, ``sequence``, ``payload``) into blocks, write them to ``table`` and return them.

    ``<table>_register`` records each chain's ``block_count`` and ``head_hash`` so that truncation can be detected.

    Each hash depends on the previous one, so hashing a chain is inherently sequential. Everything else is distributed:
    long chains are sorted and split into parts across the cluster, bounded passes propagate only the hash from one
    part to the next, and then all parts are linked and written in parallel.
    """
    long_chains = stored(
        entries.groupBy("chain").count().filter(F.col("count") > blocks_per_part),
        "long-chains",
    )
    parts = entries.withColumns({"linked": F.lit(0), "head": F.lit(GENESIS)})
    if max_length := long_chains.agg(F.max("count")).first()[0]:
        long_entries = entries.join(long_chains, "chain", "left_semi")
        long_parts = _parts_with_heads(
            long_entries, max_length, blocks_per_part, blocks_per_part * parts_per_pass
        )
        parts = union_all([parts.join(long_chains, "chain", "left_anti"), long_parts])
    with warehouse.transaction() as txn:
        blocks = txn.replace(table, _link_blocks(parts))
        head_aggs = F.max("block_no").alias("block_count"), F.max_by(
            "block_hash", "block_no"
        ).alias("head_hash")
        txn.replace(f"{table}_register", blocks.groupBy("chain").agg(*head_aggs))
    return blocks


def broken_blocks(blocks: DataFrame, register: DataFrame) -> DataFrame:
    """Return each integrity ``finding``, from ``block_no`` to ``last_block_no``. Chains need not fit in one task.

    - ``altered``: a block's stored hash does not match its recomputed hash.
    - ``unlinked``: ``previous_hash`` is not ``GENESIS`` for block 1, or predecessors exist but none has that hash.
    - ``repeated``: multiple blocks share a block number.
    - ``extra``: the chain is not registered, or the block number is outside the registered range.
    - ``wrong_head``: a chain's last block does not match the registered head hash.
    - ``missing``: a contiguous range of registered block numbers has no blocks.
    """
    block_no = F.col("block_no")
    expected_hash = F.sha2(
        F.concat("payload", F.lit("-"), F.coalesce("previous_hash", F.lit(""))), 256
    )
    joined = blocks.withColumn("altered", _differs(expected_hash, "block_hash")).join(
        register, "chain", "left"
    )
    checked = joined.select(
        *BLOCK_KEY,
        "previous_hash",
        "block_hash",
        "altered",
        (~is_true(block_no.between(1, F.col("block_count")))).alias("extra"),
        is_true(
            (block_no == F.col("block_count"))
            & _differs(F.col("head_hash"), "block_hash")
        ).alias("wrong_head"),
    )
    checked = stored(checked, "checked-blocks")
    flags = {name: F.bool_or(name) for name in ("altered", "extra", "wrong_head")} | {
        "repeated": F.count("*") > 1
    }
    failures = F.array_compact(
        F.array(*(F.when(flag, name) for name, flag in flags.items()))
    )
    flagged = (
        checked.groupBy(*BLOCK_KEY)
        .agg(failures.alias("raised"))
        .select(*BLOCK_KEY, F.explode("raised").alias("finding"))
    )
    block_findings = flagged.unionByName(_find_unlinked_blocks(checked)).withColumn(
        "last_block_no", block_no
    )
    return block_findings.unionByName(
        _missing(checked.filter("NOT extra").select(*BLOCK_KEY).distinct(), register)
    )


def _differs(expected: Column, column: str) -> Column:
    return ~is_true(expected == F.col(column))


def _find_unlinked_blocks(blocks: DataFrame) -> DataFrame:
    previous = blocks.select(
        "chain", F.try_add("block_no", F.lit(1)), "block_hash"
    ).toDF(*BLOCK_KEY, "previous_hash")
    unmatched = blocks.filter("block_no != 1").join(
        previous, [*BLOCK_KEY, "previous_hash"], "left_anti"
    )
    invalid_first_blocks = blocks.filter(
        (F.col("block_no") == 1) & _differs(F.lit(GENESIS), "previous_hash")
    )
    unlinked = unmatched.join(previous, BLOCK_KEY, "left_semi").unionByName(
        invalid_first_blocks
    )
    return unlinked.select(*BLOCK_KEY, F.lit("unlinked").alias("finding")).distinct()


def _missing(block_keys: DataFrame, register: DataFrame) -> DataFrame:
    """Find gaps in block numbers. Each block ends a gap (-1) and starts one (+1); adjacent blocks' markers cancel."""

    def mark_boundary(df: DataFrame, after: Column, delta: int) -> DataFrame:
        return df.select(
            "chain", after.cast("bigint").alias("after"), F.lit(delta).alias("opens")
        )

    chains = register.filter("block_count > 0")
    block_no = F.col("block_no")
    bounds = [
        mark_boundary(chains, F.lit(0), 1),
        mark_boundary(chains, F.col("block_count"), -1),
    ]
    markers = union_all(
        [
            *bounds,
            mark_boundary(block_keys, block_no - 1, -1),
            mark_boundary(block_keys, block_no, 1),
        ]
    )
    gap_boundaries = (
        markers.groupBy("chain", "after")
        .agg(F.sum("opens").alias("opens"))
        .filter("opens != 0")
    )
    return (
        with_previous(gap_boundaries, ["chain"], ["after"], "after", "opened_after")
        .filter("opens < 0")
        .select(
            "chain",
            (F.col("opened_after") + 1).alias("block_no"),
            F.lit("missing").alias("finding"),
            F.col("after").alias("last_block_no"),
        )
    )


def _parts_with_heads(
    entries: DataFrame, max_length: int, part_size: int, pass_size: int
) -> DataFrame:
    """Split chains into parts, adding each part's block offset (``linked``) and preceding block hash (``head``)."""
    spark = entries.sparkSession
    staging_dir = new_work_folder(entries.sparkSession, "chain-parts")
    index = F.col("place") - 1
    offsets = {"part": index - index % part_size, "pass": index - index % pass_size}
    chunked = (
        with_group_position(entries, ["chain"], ["sequence"], "place")
        .withColumns(offsets)
        .drop("place")
    )
    chunked.repartition(get_parallelism(spark), "chain", "part").write.partitionBy(
        "pass"
    ).parquet(staging_dir)
    staged = spark.read.schema(chunked.schema).parquet(staging_dir)

    heads: list[DataFrame] = []
    for start in range(0, max_length, pass_size):
        rows = staged.filter(F.col("pass") == start).withColumn("linked", F.lit(start))
        seeded = (
            rows.join(heads[-1], ["chain", "linked"])
            if heads
            else rows.withColumn("head", F.lit(GENESIS))
        )
        part_ends = _link_blocks(seeded, every=part_size).withColumnsRenamed(
            {"block_no": "linked", "block_hash": "head"}
        )
        heads.append(materialise(part_ends.select("chain", "linked", "head")))
    parts = staged.withColumnRenamed("part", "linked").join(
        union_all(heads), ["chain", "linked"], "left"
    )
    return parts.fillna({"head": GENESIS})


def _link_blocks(parts: DataFrame, every: int = 1) -> DataFrame:
    """Hash each part starting from its ``head``, and return the blocks whose number is a multiple of ``every``."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_part, block_no, last_hash = None, 0, ""
        for batch in batches:
            links = []
            columns = (
                batch[name].to_pylist()
                for name in ("chain", "linked", "head", "payload")
            )
            for row_idx, (chain, offset, head_hash, payload) in enumerate(
                zip(*columns)
            ):
                if (chain, offset) != current_part:
                    current_part = (chain, offset)
                    block_no = offset
                    last_hash = head_hash
                block_no, previous_hash = block_no + 1, last_hash
                last_hash = sha256(f"{payload}-{previous_hash}".encode()).hexdigest()
                if block_no % every == 0:
                    links.append((row_idx, block_no, previous_hash, last_hash))
            if links:
                indices, *link_cols = map(pa.array, zip(*links))
                yield pa.record_batch(
                    [*batch.select(ENTRY_COLUMNS).take(indices).columns, *link_cols],
                    schema.names,
                )

    schema = StructType(
        [*parts.select(*ENTRY_COLUMNS).schema, *StructType.fromDDL(LINK_SCHEMA)]
    )
    partitioned = parts.select(*ENTRY_COLUMNS, "linked", "head").repartition(
        "chain", "linked"
    )
    return partitioned.sortWithinPartitions("chain", "linked", "sequence").mapInArrow(
        hash_partition, schema
    )
