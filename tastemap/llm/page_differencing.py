"""Extract the main text of web pages by diffing each page against the pages with the nearest URLs.

Pages on the same host with similar paths usually share a template. Their text lines are aligned by longest common
subsequence (LCS), and a line that a page shares with both of its reference pages is removed. The remaining text also
shows whether an ``<article>`` is the main content or just a teaser. Boilerplate that differs on every page, such as ads
and reader comments, can only be detected from its markup. Neighbouring articles may quote the same paragraph, so
article prose is removed only if it also appears on most of the host's pages.

Versions (near-duplicates) of a page don't reveal its template, and neither does a page that contains another. Each URL
is represented by its page with the most text. Consecutive URLs that are each a version of the previous one form a run,
represented by its first URL: the run head. A page's reference pages (partners) are the nearest run heads that aren't
versions of it, however many pages lie in between. A large template makes short posts look alike, so versions must also
match after excluding the host's most frequent lines. An article's own lines are never among those as long as another
page uses the same template.

Only the URLs are sorted to compute evenly sized range partitions, which spread a large host or run over many tasks.
Runs are detected on page signatures (outlines): the hashes and lengths of a page's lines. The text is parsed again
rather than materialized, and is shuffled once, together with the run heads that each range needs.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, chain, groupby, islice, repeat, zip_longest
from operator import attrgetter, itemgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    first,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    sha2,
    signum,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tastemap.llm.batches import as_strings, slice_by_bytes
from tastemap.llm.frames import literal_array
from tastemap.llm.html_lines import (
    FURNITURE,
    IN_ARTICLE,
    IN_MAIN,
    PROSE,
    UNMARKED,
    text_lines,
)
from tastemap.operators.joins import join_dimension, shuffle_partitions
from tastemap.operators.ordering import top_k, with_row_index
from tastemap.workspace import stored

# REACH is the number of runs on each side of a page that are available within its task. While they yield too few
# reference pages, the search radius is multiplied by WIDENING.
REACH, WIDENING = 3, 8
# Two pages that share this fraction of their text are versions of one page, and can't be used to infer its template.
DUPLICATE_OVERLAP_THRESHOLD = 0.9
# Minimum number of distinct pages for a line to count as common to a host. Two could just be edits of one article.
MIN_COMMON_PAGES = 3

_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)
_TRACKING_PARAM_PATTERN = re.compile(
    r"[?&](?:utm\w*|fbclid|gclid|msclkid|ref|phpsessid|session_?id)=[^&]*",
    re.IGNORECASE,
)
_NUMERIC_TOKEN_PATTERN = re.compile(r"\b\w*\d\w*")
_SLICE_BYTES = 2**21
# One line of a signature. ``gist`` is its hash with numbers (e.g. counters) masked. FURNITURE lines have length 0.
_LINE_DTYPE = np.dtype([("hash", "<u8"), ("gist", "<u8"), ("length", "<u4")])
_SIGNATURE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "path": pa.string(),
        "size": pa.int64(),
        "content": pa.binary(),
        "address": pa.string(),
        "gists": pa.list_(pa.int64()),
    }
)
# Row roles within a range: a host's common lines, a replicated signature to compare against, or a page to process.
_COMMON, _LENT, _OWN = range(3)
# ``content`` is JSON, a signature or compressed lines. A row must sort before the pages whose path is ``due``.
_PARTITIONED_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "role": pa.int32(),
        "host": pa.string(),
        "path": pa.string(),
        "due": pa.string(),
        "run": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "content": pa.binary(),
    }
)
_UNMATCHED_SCHEMA = _PARTITIONED_SCHEMA.append(pa.field("outline", pa.binary())).append(
    pa.field("common", pa.string())
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_shared_lines": pa.int64(),
    }
)

_RangeKey = tuple[str, str, int]
_HostPath = tuple[str, str]
_RowIterator = Iterator[dict]


class _PageSignature(NamedTuple):
    """A page's ordered line hashes, plus the length and normalized hash of each non-``FURNITURE`` line, by hash."""

    path: str
    hashes: list[int]
    lengths: dict[int, int]
    gists: dict[int, int]
    run: int | None


class _CommonLines(NamedTuple):
    """Normalized line hashes on most of a host's distinct pages (``usual``), and the most frequent (``template``)."""

    usual: frozenset[int]
    template: frozenset[int]

    @classmethod
    def of(cls, counts_json: str | bytes) -> _CommonLines:
        counts = {line["gist"]: line["count"] for line in json.loads(counts_json)}
        max_count = max(counts.values(), default=0)
        return cls(
            frozenset(counts),
            frozenset(
                normalized_hash
                for normalized_hash, count in counts.items()
                if count == max_count
            ),
        )


class _Page(NamedTuple):
    row: dict
    lines: list[tuple[str, str]]
    outline: _PageSignature
    common: _CommonLines


def extract_main_text(pages: DataFrame, n_partners: int = 2) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_shared_lines`` per row of ``page_id``, ``url`` and ``html``.

    Text blocks are separated by a blank line. ``n_shared_lines`` counts those shared with all of the reference pages.

    Null or empty HTML gives empty text, and long pages are not truncated. A page with no reference page, because its
    URL is null or its host has only duplicates of it, is extracted from its markup alone. Equal URLs are ordered by id,
    with a null id treated as 0, and each duplicate row produces its own output row. Other columns are ignored, and
    empty input gives an empty result.
    """
    url = make_valid_utf8(coalesce("url", lit("")))
    keyed_pages = pages.select(
        lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        "html",
    )
    n_ranges = shuffle_partitions(pages.sparkSession)
    reach = max(REACH, n_partners)
    boundaries = _compute_range_boundaries(keyed_pages, n_ranges)
    url_boundaries = [boundary[:2] for boundary in boundaries]

    signatures = _parse_pages(
        keyed_pages.where(col("host") != ""), _build_signature_row, _SIGNATURE_SCHEMA
    )
    largest_per_url = signatures.groupBy("host", "path").agg(
        F.max(struct("size", "content", "address", "gists")).alias("page")
    )
    largest_per_url = stored(
        largest_per_url.select("host", "path", "page.*"), "outlines"
    )
    common_lines = stored(_find_common_lines(largest_per_url), "common-lines")
    replicated_common_lines = _map_partition_rows(
        common_lines,
        partial(_replicate_common_lines, cuts=[host for host, _ in url_boundaries]),
    )
    urls = _map_partition_rows(
        largest_per_url.select("host", "path", "content"),
        partial(_assign_urls_to_ranges, cuts=url_boundaries),
    )
    partitioned_urls = _partition_by_range(n_ranges, replicated_common_lines, urls)
    heads, n_runs = _assign_global_run_ids(
        stored(
            _map_partition_rows(
                partitioned_urls, partial(_find_run_heads, reach=reach)
            ),
            "heads",
        ),
        n_ranges,
    )

    partitioned_pages = _partition_by_range(
        n_ranges,
        replicated_common_lines,
        _map_partition_rows(
            heads,
            partial(
                _replicate_run_heads,
                edges=_compute_range_overlaps(heads, url_boundaries, reach),
            ),
        ),
        _parse_pages(
            keyed_pages, partial(_compress_page, cuts=boundaries), _PARTITIONED_SCHEMA
        ),
    )
    extracted = _map_partition_rows(
        partitioned_pages,
        partial(_extract_matched_pages, reach=reach, n_partners=n_partners),
        _EXTRACTED_SCHEMA,
    )
    unmatched = _map_partition_rows(
        partitioned_pages,
        partial(_find_unmatched_pages, reach=reach, n_partners=n_partners),
        _UNMATCHED_SCHEMA,
    )
    return extracted.union(
        _extract_with_expanding_search(unmatched, heads, n_runs, reach, n_partners)
    )


def lcs_mask(sequence: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a mask of the elements of ``sequence`` in an LCS with ``other``, using linear space (Hirschberg)."""
    is_common = np.isin(sequence, other)
    if not is_common.all():
        is_common[is_common] = lcs_mask(sequence[is_common], other)
        return is_common
    other = other[np.isin(other, sequence)]
    if len(sequence) <= 1 or np.array_equal(sequence, other[: len(sequence)]):
        return is_common
    left, right = np.array_split(sequence, 2)
    split_index = np.argmax(
        _lcs_prefix_lengths(left, other)
        + _lcs_prefix_lengths(right[::-1], other[::-1])[::-1]
    )
    return np.concatenate(
        [lcs_mask(left, other[:split_index]), lcs_mask(right, other[split_index:])]
    )


def _lcs_prefix_lengths(sequence: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``sequence`` and each prefix of ``other``."""
    lengths = np.zeros(len(other) + 1, dtype=np.int32)
    for value in sequence:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other == value))
        )
    return lengths


def _parse_pages(
    keyed_pages: DataFrame, build_row: Callable[[dict, list], dict], schema: pa.Schema
) -> DataFrame:
    """Parse each page's HTML and return the row that ``build_row`` creates from its other columns and text lines."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["html"], _SLICE_BYTES):
                pages = batch[row_slice].drop_columns("html").to_pylist()
                htmls = as_strings(batch["html"][row_slice])
                yield pa.RecordBatch.from_pylist(
                    list(map(build_row, pages, map(text_lines, htmls))), schema
                )

    return keyed_pages.mapInArrow(parse_batches, from_arrow_schema(schema))


def _map_partition_rows(
    df: DataFrame,
    transform: Callable[[_RowIterator], _RowIterator],
    schema: pa.Schema = _PARTITIONED_SCHEMA,
) -> DataFrame:
    """Stream each partition's rows through ``transform``."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["content"], _SLICE_BYTES)
        )
        output_rows = transform(row for chunk in chunks for row in chunk.to_pylist())
        while rows := list(islice(output_rows, 256)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return df.mapInArrow(transform_batches, from_arrow_schema(schema))


def _partition_by_range(n_ranges: int, *dfs: DataFrame) -> DataFrame:
    partitioned = reduce(DataFrame.union, dfs).repartitionById(n_ranges, "range")
    return partitioned.sortWithinPartitions(
        "range", "host", coalesce("due", "path"), "role"
    )


def _compute_range_boundaries(keyed_pages: DataFrame, n_ranges: int) -> list[_RangeKey]:
    """Return the starting key of every range except the first."""
    keys = keyed_pages.select(
        "host", "path", coalesce("page_id", lit(0)).alias("page_id")
    )
    keys = with_row_index(keys, keys.columns, "position")
    range_size = max(-(-keyed_pages.count() // n_ranges), 1)
    boundary_keys = keys.where(
        (col("position") > 0) & (col("position") % range_size == 0)
    )
    return sorted(tuple(row[:3]) for row in boundary_keys.collect())


def _assign_global_run_ids(heads: DataFrame, n_ranges: int) -> tuple[DataFrame, int]:
    """Return the run heads with ``run`` numbered globally rather than per range, and the total number of runs."""
    counts = dict(heads.groupBy("range").count().collect())
    offsets = [0, *accumulate(counts.get(range_id, 0) for range_id in range(n_ranges))]
    return (
        heads.withColumn(
            "run", col("run") + literal_array(offsets, "long")[col("range")]
        ),
        offsets[-1],
    )


def _compute_range_overlaps(
    heads: DataFrame, cuts: list[_HostPath], reach: int
) -> tuple[list[_HostPath], list[_HostPath]]:
    """Return, per boundary, the first run head needed by the pages after it and the last needed by those before it."""
    keys = heads.select("host", "path", "range")
    first_heads, last_heads = (
        top_k(keys, ["range"], [order("host"), order("path")], reach + 1)
        for order in (asc, desc)
    )
    candidates = sorted(
        {(row.host, row.path) for row in first_heads.union(last_heads).collect()}
    )
    ends = (
        [bisect_right(candidates, boundary) for boundary in cuts] if candidates else []
    )
    return [candidates[max(end - reach - 1, 0)] for end in ends], [
        candidates[min(end + reach, len(candidates)) - 1] for end in ends
    ]


def _find_common_lines(signatures: DataFrame) -> DataFrame:
    """Return, per host, the page count of each normalized line hash that appears on most of its pages.

    Pages with the same ``address`` (the path without tracking parameters) or the same normalized hashes count once.
    """
    largest_per_address = signatures.groupBy("host", "address").agg(
        F.max(struct("size", "gists"))["gists"].alias("gists")
    )
    distinct_pages = (
        largest_per_address.where(F.size("gists") > 0)
        .select("host", "gists")
        .distinct()
    )
    line_counts = (
        distinct_pages.select("host", explode("gists").alias("gist"))
        .groupBy("host", "gist")
        .count()
    )
    host_totals = distinct_pages.groupBy("host").agg(F.count("*").alias("n_pages"))
    common_lines = (
        line_counts.where(col("count") >= MIN_COMMON_PAGES)
        .join(host_totals, "host")
        .where("2 * count > n_pages")
    )
    counts_json = to_json(sort_array(collect_list(struct("gist", "count"))))
    return common_lines.groupBy("host").agg(counts_json.cast("binary").alias("content"))


def _replicate_common_lines(rows: _RowIterator, cuts: list[str]) -> _RowIterator:
    for row in rows:
        for range_id in range(
            bisect_left(cuts, row["host"]), bisect_right(cuts, row["host"]) + 1
        ):
            yield {**row, "range": range_id, "role": _COMMON, "due": ""}


def _build_signature_row(page: dict, lines: list[tuple[str, str]]) -> dict:
    size = sum(len(line) for kind, line in lines if kind != FURNITURE)
    content = _hash_lines(lines)
    normalized_hashes = sorted(
        set(_decode_signature(page["path"], content).gists.values())
    )
    return {
        **page,
        "size": size,
        "content": content,
        "address": _strip_tracking_params(page["path"]),
        "gists": normalized_hashes,
    }


def _strip_tracking_params(path: str) -> str:
    """Remove tracking parameters from a path, wherever they appear in the query string."""
    return _TRACKING_PARAM_PATTERN.sub("", path).replace("?", "&")


def _hash_lines(lines: list[tuple[str, str]]) -> bytes:
    def hash_line(kind: str, line: str) -> tuple[int, int, int]:
        encoded = line.encode()
        exact_hash = xxh3_64_intdigest(encoded)
        if kind == FURNITURE:
            return exact_hash, 0, 0
        has_digit = len(encoded.translate(None, b"0123456789")) < len(encoded)
        normalized_hash = (
            xxh3_64_intdigest(_NUMERIC_TOKEN_PATTERN.sub("0", line).encode())
            if has_digit
            else exact_hash
        )
        # Normalized hashes are counted in Spark, so drop one bit to fit its signed integers.
        return exact_hash, normalized_hash >> 1, len(line)

    return np.array([hash_line(*line) for line in lines], dtype=_LINE_DTYPE).tobytes()


def _decode_signature(
    path: str, encoded: bytes, run_id: int | None = None
) -> _PageSignature:
    lines = np.frombuffer(encoded, dtype=_LINE_DTYPE).tolist()
    lengths = {line_hash: length for line_hash, _, length in lines if length}
    normalized_hashes = {
        line_hash: normalized_hash
        for line_hash, normalized_hash, length in lines
        if length
    }
    return _PageSignature(
        path,
        [line_hash for line_hash, _, _ in lines],
        lengths,
        normalized_hashes,
        run_id,
    )


def _compress_page(
    page: dict, lines: list[tuple[str, str]], cuts: list[_RangeKey]
) -> dict:
    range_id = bisect_right(cuts, (page["host"], page["path"], page["page_id"] or 0))
    # zlib compresses prose to two thirds of the size achieved by the fast shuffle codec.
    content = zlib.compress("\n".join(map("".join, lines)).encode(), level=3)
    return {**page, "range": range_id, "role": _OWN, "content": content}


def _decompress_lines(content: bytes) -> list[tuple[str, str]]:
    return [
        (line[0], line[1:]) for line in zlib.decompress(content).decode().splitlines()
    ]


def _assign_urls_to_ranges(rows: _RowIterator, cuts: list[_HostPath]) -> _RowIterator:
    """Assign each URL to a range. A URL on a boundary ends its range and is replicated to the next URL's range."""
    for row in rows:
        range_id, next_range_id = (
            bisect_fn(cuts, (row["host"], row["path"]))
            for bisect_fn in (bisect_left, bisect_right)
        )
        yield {**row, "range": range_id, "role": _OWN}
        if next_range_id != range_id:
            yield {**row, "range": next_range_id, "role": _LENT}


def _group_by_host(rows: _RowIterator) -> Iterator[tuple[bytes, _RowIterator]]:
    """Yield the common-lines JSON and remaining rows of each host in a range. Common lines, if any, sort first."""
    for _, host_rows in groupby(rows, itemgetter("range", "host")):
        first_row = next(host_rows)
        yield (
            (first_row["content"], host_rows)
            if first_row["role"] == _COMMON
            else (b"[]", chain([first_row], host_rows))
        )


def _find_run_heads(rows: _RowIterator, reach: int) -> _RowIterator:
    """Yield the first URL of each run.

    ``due`` is the path of the head ``reach`` runs earlier, or empty (sorting first) if the host has none in this range.
    """
    run_counts = Counter()
    for counts_json, host_rows in _group_by_host(rows):
        common_lines = _CommonLines.of(counts_json)
        previous = None
        recent_paths = deque([""] * reach, maxlen=reach)
        for row in host_rows:
            signature = _decode_signature(row["path"], row["content"])
            if row["role"] == _OWN and not (
                previous and _are_page_versions(signature, previous, common_lines)
            ):
                yield {**row, "due": recent_paths[0], "run": run_counts[row["range"]]}
                recent_paths.append(signature.path)
                run_counts[row["range"]] += 1
            previous = signature


def _replicate_run_heads(
    heads: _RowIterator, edges: tuple[list[_HostPath], list[_HostPath]]
) -> _RowIterator:
    lower_bounds, upper_bounds = edges
    for head in heads:
        key = head["host"], head["path"]
        for range_id in range(
            bisect_left(upper_bounds, key), bisect_right(lower_bounds, key) + 1
        ):
            yield {**head, "range": range_id, "role": _LENT}


def _match_reference_pages(
    rows: _RowIterator, reach: int, n_partners: int
) -> Iterator[tuple[_Page, list[_PageSignature] | None]]:
    """Yield each page with its reference pages, or None if it has too few and more runs may lie beyond ``reach``."""
    get_path = attrgetter("path")
    for counts_json, host_rows in _group_by_host(rows):
        common_lines = _CommonLines.of(counts_json)
        heads = []
        for row in host_rows:
            if row["role"] == _LENT:
                insort(
                    heads,
                    _decode_signature(row["path"], row["content"], row["run"]),
                    key=get_path,
                )
                continue
            del heads[
                : max(bisect_right(heads, row["path"], key=get_path) - reach - 1, 0)
            ]
            split_index = bisect_right(heads, row["path"], key=get_path)
            preceding = heads[:split_index][::-1]
            following = heads[split_index : split_index + reach]
            page = _deserialize_page(row, common_lines)
            # Try the head of the page's own run last. It can differ from a page that isn't its URL's representative.
            references = _select_reference_pages(
                page,
                _merge_by_proximity(page, preceding[1:], following) + preceding[:1],
                n_partners,
            )
            if len(references) < n_partners and reach in (
                len(preceding) - 1,
                len(following),
            ):
                row.update(
                    run=preceding[0].run,
                    outline=_hash_lines(page.lines),
                    common=counts_json,
                )
                references = None
            yield page, references


def _extract_matched_pages(
    rows: _RowIterator, reach: int, n_partners: int
) -> _RowIterator:
    matches = _match_reference_pages(rows, reach, n_partners)
    return (
        _extract_page_text(page, references)
        for page, references in matches
        if references is not None
    )


def _find_unmatched_pages(
    rows: _RowIterator, reach: int, n_partners: int
) -> _RowIterator:
    return (
        page.row
        for page, references in _match_reference_pages(rows, reach, n_partners)
        if references is None
    )


def _extract_with_expanding_search(
    pages: DataFrame, heads: DataFrame, n_runs: int, reach: int, n_partners: int
) -> DataFrame:
    """Extract text after widening each page's search until it has enough reference pages or its host is exhausted."""

    def extract_rows(rows: _RowIterator) -> _RowIterator:
        for row in rows:
            page = _deserialize_page(row, _CommonLines.of(row["common"]))
            candidates = sorted(
                (
                    _decode_signature(head["path"], head["content"])
                    for head in row["found"]
                ),
                key=attrgetter("path"),
            )
            split_index = bisect_right(candidates, row["path"], key=attrgetter("path"))
            references = _merge_by_proximity(
                page, candidates[:split_index][::-1], candidates[split_index:]
            )[:n_partners]
            yield from repeat(_extract_page_text(page, references), row["count"])

    search_state = pages.groupBy(
        "host", "path", "run", "page_id", "url", "content", "outline", "common"
    ).count()
    search_state = search_state.select(
        sha2(to_json(struct("page_id", "url", "content")), 256).alias("key"),
        struct("host", "run", "path", "outline", "common").alias("probe"),
        struct("page_id", "url", "content", "count").alias("page"),
        array().cast("array<struct<path: string, content: binary>>").alias("found"),
        lit(True).alias("is_open"),
    )
    heads = heads.select("host", "run", struct("path", "content").alias("head"))
    inner_radius, outer_radius = 0, reach * WIDENING
    while inner_radius < n_runs:
        search_state = _search_distance_band(
            search_state, heads, inner_radius, outer_radius, n_partners
        )
        inner_radius = outer_radius
        outer_radius = outer_radius * WIDENING
    return _map_partition_rows(
        search_state.select("probe.path", "probe.common", "page.*", "found"),
        extract_rows,
        _EXTRACTED_SCHEMA,
    )


def _search_distance_band(
    search_state: DataFrame,
    heads: DataFrame,
    inner_radius: int,
    outer_radius: int,
    n_partners: int,
) -> DataFrame:
    """Add to each open search the nearest reference pages on each side, ``(inner_radius, outer_radius]`` runs away.

    Only signatures are replicated to those runs. The page's text and the reference pages found so far stay in a single
    row, keyed by its own run.
    """

    @arrow_udf("boolean")
    def is_reference_page(probes: pa.Array, candidates: pa.Array) -> pa.Array:
        def is_match(probe: dict, head: dict | None) -> bool:
            signature = _decode_signature(probe["path"], probe["outline"])
            common_lines = _CommonLines.of(probe["common"])
            return head is not None and _shares_only_template(
                signature,
                _decode_signature(head["path"], head["content"]),
                common_lines,
            )

        return pa.array(
            [
                is_match(probe.as_py(), head.as_py())
                for probe, head in zip(probes, candidates)
            ],
            pa.bool_(),
        )

    page_run = col("probe.run")
    band_runs = concat(
        F.sequence(page_run - outer_radius, page_run - inner_radius - 1),
        array(page_run),
        F.sequence(page_run + inner_radius + 1, page_run + outer_radius),
    )
    target_run = explode(when(col("is_open"), band_runs).otherwise(array(page_run)))
    lookups = search_state.select(
        "*", "probe.host", target_run.alias("run")
    ).withColumn("side", signum(col("run") - page_run))
    lookups = lookups.withColumns(
        {name: when(col("side") == 0, col(name)) for name in ("page", "found")}
    )

    joined = join_dimension(lookups, heads, ["host", "run"], "left")
    joined = joined.withColumn(
        "head", when((col("side") != 0) | lit(inner_radius == 0), col("head"))
    )
    joined = joined.withColumn("is_partner", is_reference_page("probe", "head"))
    nearest = top_k(
        joined,
        ["key", "side"],
        [desc("is_partner"), F.abs(col("run") - page_run)],
        n_partners,
    )
    references = concat(
        first("found", ignorenulls=True),
        collect_list(when(col("is_partner"), col("head"))),
    )
    return nearest.groupBy("key").agg(
        *[first(name, ignorenulls=True).alias(name) for name in ("probe", "page")],
        references.alias("found"),
        ((F.size(references) < n_partners) & (F.count("head") > 0)).alias("is_open"),
    )


def _deserialize_page(row: dict, common_lines: _CommonLines) -> _Page:
    lines = _decompress_lines(row["content"])
    return _Page(
        row, lines, _decode_signature(row["path"], _hash_lines(lines)), common_lines
    )


def _merge_by_proximity(
    page: _Page, preceding: list[_PageSignature], following: list[_PageSignature]
) -> list[_PageSignature]:
    """Merge two nearest-first lists, ranking by longest path prefix shared with the page and then by sort distance."""
    interleaved = filter(None, chain.from_iterable(zip_longest(preceding, following)))
    return sorted(
        interleaved,
        key=lambda other: -len(commonprefix([page.outline.path, other.path])),
    )


def _select_reference_pages(
    page: _Page, candidates: Iterable[_PageSignature], n_partners: int
) -> list[_PageSignature]:
    eligible = (
        candidate
        for candidate in candidates
        if _shares_only_template(page.outline, candidate, page.common)
    )
    return list(islice(eligible, n_partners))


def _extract_page_text(
    page: _Page, references: list[_PageSignature]
) -> dict[str, object]:
    id_by_hash = {
        line_hash: line_id for line_id, line_hash in enumerate(page.outline.hashes)
    }

    def to_line_ids(lines: list[int]) -> np.ndarray:
        return np.array(
            [id_by_hash[line_hash] for line_hash in lines if line_hash in id_by_hash],
            dtype=np.int64,
        )

    line_ids = to_line_ids(page.outline.hashes)
    # Templates repeat some lines more often on longer pages, so every occurrence of an aligned line counts as shared.
    alignments = [
        np.isin(line_ids, line_ids[lcs_mask(line_ids, to_line_ids(reference.hashes))])
        for reference in references
    ]
    is_shared = (
        np.all(alignments, axis=0)
        if alignments
        else np.zeros(len(line_ids), dtype=bool)
    )
    main_lines = _select_main_content(_remove_boilerplate(page, is_shared))
    return {
        **page.row,
        "text": "\n\n".join(main_lines),
        "n_shared_lines": int(is_shared.sum()),
    }


def _remove_boilerplate(page: _Page, is_shared: np.ndarray) -> list[tuple[str, str]]:
    """Return the page's lines without ``FURNITURE`` and shared lines.

    Shared prose is removed only if it is common to the host and makes up less than half of the page's prose.
    """
    signature = page.outline
    lines = list(zip(page.lines, page.outline.hashes, is_shared))
    prose_is_shared = {
        line_hash: shared for (kind, _), line_hash, shared in lines if kind == PROSE
    }
    boilerplate_prose = {
        line_hash
        for line_hash in filter(prose_is_shared.get, prose_is_shared)
        if signature.gists[line_hash] in page.common.usual
    }
    if 2 * sum(map(signature.lengths.get, boilerplate_prose)) >= sum(
        map(signature.lengths.get, prose_is_shared)
    ):
        boilerplate_prose = set()
    return [
        (kind, line)
        for (kind, line), line_hash, shared in lines
        if kind != FURNITURE
        and not (line_hash in boilerplate_prose if kind == PROSE else shared)
    ]


def _select_main_content(lines: list[tuple[str, str]]) -> list[str]:
    """Return the article lines if they hold at least half of the text, else any ``<main>`` lines, else all lines."""
    size_by_kind = Counter()
    for kind, line in lines:
        size_by_kind[kind] += len(line)
    if 2 * (size_by_kind[PROSE] + size_by_kind[IN_ARTICLE]) >= size_by_kind.total():
        selected_kinds = {PROSE, IN_ARTICLE}
    else:
        selected_kinds = (
            {IN_MAIN} if size_by_kind[IN_MAIN] else {PROSE, IN_ARTICLE, UNMARKED}
        )
    return [line for kind, line in lines if kind in selected_kinds]


def _shares_only_template(
    page: _PageSignature, other: _PageSignature, common_lines: _CommonLines
) -> bool:
    """Check that two pages aren't versions of each other and that neither contains the other's non-template text."""
    if _are_page_versions(page, other, common_lines):
        return False
    if page.lengths.keys().isdisjoint(other.lengths):
        return True
    page_content, other_content = (
        _non_template_lines(signature, common_lines) for signature in (page, other)
    )
    return not (
        page_content and _is_mostly_contained(page_content, other_content)
    ) and not (other_content and _is_mostly_contained(other_content, page_content))


def _are_page_versions(
    page: _PageSignature, other: _PageSignature, common_lines: _CommonLines
) -> bool:
    if page.path == other.path:
        return True
    if not _are_near_duplicates(page.lengths, other.lengths):
        return False
    normalized_contents = (
        {
            signature.gists[line_hash]: length
            for line_hash, length in _non_template_lines(
                signature, common_lines
            ).items()
        }
        for signature in (page, other)
    )
    return _strip_tracking_params(page.path) == _strip_tracking_params(
        other.path
    ) or _are_near_duplicates(*normalized_contents)


def _non_template_lines(
    page: _PageSignature, common_lines: _CommonLines
) -> dict[int, int]:
    return {
        line_hash: length
        for line_hash, length in page.lengths.items()
        if page.gists[line_hash] not in common_lines.template
    }


def _are_near_duplicates(left: dict[int, int], right: dict[int, int]) -> bool:
    return _is_mostly_contained(left, right) and _is_mostly_contained(right, left)


def _is_mostly_contained(lengths: dict[int, int], other: dict[int, int]) -> bool:
    return sum(
        map(lengths.get, lengths.keys() & other.keys())
    ) >= DUPLICATE_OVERLAP_THRESHOLD * sum(lengths.values())
