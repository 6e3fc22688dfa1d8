"""Allow or block URLs using an arbitrarily large rule list.

The rules are compiled into one array sorted by the 64-bit xxHash of ``host + path``, stored in
segments. Executors memory-map the segments, so their workers share one copy and read only the
pages that a binary search touches. Digest matches are verified against the stored key to rule out
hash collisions. The URLs are never shuffled.
"""

from __future__ import annotations

import json
import math
import string
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsync.functions import ColumnOrName
from pubsync.llm.arrays import unflatten_bytes, flatten_bytes, ranges
from pubsync.llm.workers import with_computed_columns
from pubsync.shipping import ship_package
from pubsync.sources.storage import Folder, OutputPath, create_scratch_folder

ALLOW, BLOCK = "allow", "block"

# Spark's ``xxhash64`` always uses this seed.
_SEED = 42
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SEGMENT_SUMMARY_SCHEMA = "segment bigint, name string, longest bigint"


@dataclass(frozen=True)
class RuleIndex:
    """A compiled rule index: the segment files in ``folder``, listed in digest order."""

    folder: str
    segments: Sequence[str]
    digest_bits: int
    longest_key: int


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_index_entries(rules_df: DataFrame, digest_bits: int) -> DataFrame:
    """Build one entry per rule, plus one per host listing the path lengths of its rules."""
    valid_df = rules_df.select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).where(
        F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return (
        valid_df.selectExpr(
            "stack(2, concat(host, path), verdict, NULL, host, NULL, octet_length(path))"
            " AS (key, verdict, path_length)"
        )
        .groupBy("key")
        .agg(
            F.bool_or(F.col("verdict") == BLOCK).alias("blocks"),
            F.collect_set("path_length").alias("path_lengths"),
        )
        .withColumn("digest", F.shiftright(F.xxhash64("key"), 64 - digest_bits))
    )


def _write_segment(folder_uri: str, entries: pa.Table) -> pa.Table:
    """Write a sorted segment under a unique file name, so that task retries cannot corrupt it."""
    filesystem, path = pyarrow.fs.FileSystem.from_uri(folder_uri)
    name = f"url-rules-{uuid.uuid4().hex}.arrow"
    sorted_entries = entries.drop_columns("segment").sort_by("digest").combine_chunks()
    with filesystem.open_output_stream(f"{path}/{name}") as sink:
        with pa.ipc.new_file(sink, sorted_entries.schema) as writer:
            writer.write_table(sorted_entries)
    max_key_length = pc.max(pc.binary_length(entries["key"])).as_py()
    return pa.table(
        {"segment": entries["segment"][:1], "name": [name], "longest": [max_key_length]}
    )


def compile_rules(
    rules_df: DataFrame,
    output: OutputPath = None,
    segment_rules: int = 500_000,
    digest_bits: int = 64,
) -> RuleIndex:
    """Compile rules (``host``, ``path``, ``verdict``), or load the existing index in ``output``.

    Each digest range, holding about ``segment_rules`` rules, is sorted and written by one task.
    Fewer ``digest_bits`` cause more collisions but never change a verdict.

    A null path covers the whole host. If a rule appears with both verdicts, block takes precedence.
    Invalid rules are dropped: those with no host, an unknown verdict, a slash in the host, or a
    non-empty path that does not start with a slash.
    """
    spark = rules_df.sparkSession
    folder = create_scratch_folder(spark) if output is None else Folder(spark, output)
    manifest, uri = folder / "index.json", folder.uri
    if not manifest.exists():
        ship_package(spark)
        target_uri = folder.uri_for_tasks()
        range_bits = min(
            math.ceil(math.log2(max(rules_df.count() / segment_rules, 2))), digest_bits
        )
        summaries = (
            _build_index_entries(rules_df, digest_bits)
            .withColumn("segment", F.shiftright("digest", digest_bits - range_bits))
            .groupBy("segment")
            .applyInArrow(
                lambda entries: _write_segment(target_uri, entries),
                _SEGMENT_SUMMARY_SCHEMA,
            )
            .collect()
        )
        names = [segment.name for segment in sorted(summaries)]
        max_key_length = max((segment.longest for segment in summaries), default=0)
        manifest.write_note(
            json.dumps(asdict(RuleIndex(uri, names, digest_bits, max_key_length)))
        )
    return RuleIndex(**json.loads(manifest.read_note()) | {"folder": uri})


@cache
def _mmap_segment(name: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)


def _look_up(index: RuleIndex, keys: pa.BinaryArray) -> pa.RecordBatch:
    """Return the index entries matching ``keys``, with each key's input position in ``place``."""
    key_bytes = keys.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, key_bytes, repeat(_SEED)), np.uint64, len(keys)
    )
    digests = hashes.view(np.int64) >> (64 - index.digest_bits)
    order, matches = np.argsort(digests), []
    digests = digests[order]
    for segment in map(_mmap_segment, index.segments):
        stored = segment["digest"].to_numpy()
        in_range = slice(
            digests.searchsorted(stored[0]), digests.searchsorted(stored[-1], "right")
        )
        starts = stored.searchsorted(digests[in_range])
        counts = stored.searchsorted(digests[in_range], "right") - starts
        positions = np.repeat(order[in_range], counts)
        entries = segment.take(ranges(starts, counts))
        is_match = pc.equal(entries["key"].cast(pa.binary()), keys.take(positions))
        matches.append(
            entries.append_column("place", pa.array(positions)).filter(is_match)
        )
    return pa.concat_batches(matches)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    return unflatten_bytes(
        data[ranges(starts, lengths)], np.append(0, np.cumsum(lengths))
    )


def _expand_domain_suffixes(
    hosts: pa.Array, max_length: int
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return each host and parent domain of up to ``max_length`` bytes, with its row index."""
    data, offsets = flatten_bytes(hosts)
    dots = np.flatnonzero(data == ord("."))
    rows = np.append(np.arange(len(hosts)), np.searchsorted(offsets, dots, "right") - 1)
    starts = np.append(offsets[:-1], dots + 1)
    lengths = offsets[rows + 1] - starts
    is_valid = (0 < lengths) & (lengths <= max_length)
    return rows[is_valid], _extract_substrings(
        data, starts[is_valid], lengths[is_valid]
    )


def _match_longest_rules(
    index: RuleIndex, default: str, hosts: pa.Array, paths: pa.Array
):
    """Return the longest matching rule and its verdict for each host and path.

    Looks up the domain suffixes first, then probes one path prefix per indexed path length.
    """
    if not index.segments:
        return pa.nulls(len(hosts)), pa.repeat(default, len(hosts))
    rows, domains = _expand_domain_suffixes(hosts, index.longest_key)
    host_entries = _look_up(index, domains)
    indices = (
        host_entries["place"]
        .take(pc.list_parent_indices(host_entries["path_lengths"]))
        .to_numpy()
    )
    rows = rows[indices]
    domains = domains.take(indices)
    data, offsets = flatten_bytes(paths)
    lengths = np.minimum(
        host_entries["path_lengths"].flatten().to_numpy(), np.diff(offsets)[rows]
    )
    keys = pc.binary_join_element_wise(
        domains, _extract_substrings(data, offsets[rows], lengths), b""
    )

    matches = _look_up(index, keys)
    matches = matches.filter(matches["blocks"].is_valid())
    positions = matches["place"].to_numpy()
    sort_keys = [
        pc.binary_length(domains).take(positions),
        pc.utf8_length(matches["key"]),
    ]
    order = np.lexsort(sort_keys)
    best_ranks = np.full(len(hosts), -1)
    np.maximum.at(best_ranks, rows[positions[order]], np.arange(len(order)))
    best_matches = matches.take(order).take(pa.array(best_ranks, mask=best_ranks < 0))
    return best_matches["key"], pc.if_else(
        best_matches["blocks"], BLOCK, ALLOW
    ).fill_null(default)


def classify_urls(
    pages_df: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties going to the longer host.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes null URLs and
    URLs without ``://``, whose host and path are empty. Rows are classified independently and URLs
    are never truncated. Empty input produces empty output.
    """
    for name in index.segments:
        pages_df.sparkSession.sparkContext.addFile(f"{index.folder}/{name}")
    url = F.coalesce("url", F.lit(""))
    url_parts = {
        "host": _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
    }
    parsed_df = pages_df.withColumns(url_parts)
    match_rules = partial(_match_longest_rules, index, default)
    return with_computed_columns(
        parsed_df, match_rules, list(url_parts), "rule string, verdict string"
    )
