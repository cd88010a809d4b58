"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages on the same host with similar paths share a template. Each page's lines are aligned with its
neighbour's by longest common subsequence (LCS), and the shared lines are removed.

Diffing alone would keep adverts and comments, which vary between pages, and would remove a
paragraph that two articles happen to share. Markup, where available, corrects both errors: text
marked as boilerplate is dropped, and prose inside a marked article is always kept.

Pages are paired using outlines, which hold one checksum per line. The page text is shuffled only
once, in compressed form.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadscout.llm.expressions import null_to_empty, unpack_struct
from spreadscout.llm.markup import ARTICLE, MAIN, PLAIN, PROSE, Line, parse_page_lines
from spreadscout.llm.positions import with_positions
from spreadscout.llm.scratch import Store, keep, temporary_tables
from spreadscout.operators.skew import salted_join

# Captures the host and the path with its query string. Matches any input, even malformed URLs.
_URL = (
    r"(?s)^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
)
# Pages per window partition when pairing, so that no task has to hold an entire host.
_RUN_PAGES = 64
# A neighbour sharing more than this fraction of a page's content is a duplicate, not a template.
_COPY_SHARE = 0.8
# Number of neighbour lines processed per strip of the LCS table.
_STRIP_LINES = 4096


class Neighbour(NamedTuple):
    """An adjacent page: the number of leading path segments in common, and its outline."""

    nearness: int
    outline: Sequence[int]


def extract_text(pages: DataFrame) -> DataFrame:
    """Drop `html` from the pages and add or replace `text` and `n_shared_lines`.

    `text` is the main text blocks in page order, joined by spaces. `n_shared_lines` counts the
    lines removed by diffing. Null `html` is treated as empty and produces empty text. A page with
    no host, or the only page on its host, has no neighbour and is extracted from markup alone.
    Rows with the same `url` and `html` count as one page and all receive the same result. Pages
    with the same URL are ordered by hash. Pages are never truncated, other columns pass through,
    and empty input returns no rows.
    """
    key = F.unhex(
        F.md5(F.concat(F.md5(null_to_empty("url")), null_to_empty("html")))
    ).alias("key")
    with temporary_tables(pages.sparkSession) as store:
        outline = _extract_outline(F.col("html")).alias("outline")
        outlines = pages.select(key, *_parse_url(F.col("url")), outline)
        neighbours = keep(_find_neighbours(outlines, store))
    passthrough = F.struct("*").dropFields("html").alias("page")
    joined = salted_join(
        pages.select(
            key, passthrough, _extract_packed_lines(F.col("html")).alias("lines")
        ),
        neighbours.drop("count"),
        ["key"],
        sizes=neighbours.select("key", "count"),
    ).withColumn("found", _extract_main_text("lines", "path", "neighbours"))
    result = F.col("found")
    return unpack_struct(
        joined, "page", text=result["text"], n_shared_lines=result["n_shared_lines"]
    )


def extract_main_lines(
    lines: Sequence[Line], neighbours: Sequence[Neighbour]
) -> tuple[list[str], int]:
    """Return a page's main text lines and the number of lines removed by diffing."""
    page_kinds = {line.kind for line in lines}
    content_kinds = page_kinds & {PROSE, ARTICLE} or page_kinds & {MAIN} or {PLAIN}
    content = {
        index: line.text
        for index, line in enumerate(lines)
        if line.kind in content_kinds
    }
    template_indices = _find_template_lines(outline_of(lines), content, neighbours)
    removed = {index for index in template_indices if lines[index].kind != PROSE}
    return [text for index, text in content.items() if index not in removed], len(
        removed
    )


def outline_of(lines: Sequence[Line]) -> list[int]:
    """Return a signed 32-bit checksum for each line."""
    return [zlib.crc32(line.text.encode()) - (1 << 31) for line in lines]


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, using linear space."""
    common = set(left) & set(right)
    indices = [index for index, item in enumerate(left) if item in common]
    right = [item for item in right if item in common]
    aligned = _hirschberg_align([left[index] for index in indices], right)
    return [indices[pos] for pos in aligned]


def _find_template_lines(
    outline: Sequence[int], content: dict[int, str], neighbours: Sequence[Neighbour]
) -> set[int]:
    """Return indices of lines shared with the nearest non-duplicate neighbour, or both on a tie.

    If both neighbours look like duplicates, the article may just be short. In that case, use the
    lines common to all three pages, unless they cover all of the content.
    """

    def content_fraction(indices: set[int]) -> float:
        return sum(len(content.get(index, "")) for index in indices) / total_chars

    total_chars = sum(map(len, content.values())) or 1
    alignments = [
        (depth, set(longest_common_subsequence(outline, other)))
        for depth, other in neighbours
    ]
    if candidates := [
        (depth, shared)
        for depth, shared in alignments
        if content_fraction(shared) <= _COPY_SHARE
    ]:
        max_depth = max(depth for depth, _ in candidates)
        return set.intersection(
            *(shared for depth, shared in candidates if depth == max_depth)
        )
    common = (
        set.intersection(*(shared for _, shared in alignments))
        if len(alignments) > 1
        else set()
    )
    return common if content_fraction(common) < 1 else set()


def _hirschberg_align(
    left: list[int], right: list[int], offset: int = 0
) -> Iterator[int]:
    """Yield LCS indices by Hirschberg's algorithm: halve `left`, split `right` optimally, recurse."""
    if left == right:
        yield from range(offset, offset + len(left))
    elif len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        forward = _lcs_lengths(left[:mid], right)
        backward = _lcs_lengths(left[mid:][::-1], right[::-1])
        split = max(
            range(len(right) + 1), key=lambda i: forward[i] + backward[len(right) - i]
        )
        yield from _hirschberg_align(left[:mid], right[:split], offset)
        yield from _hirschberg_align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: list[int], right: list[int]) -> list[int]:
    """Return the LCS length of `left` with each prefix of `right`, using a bit-parallel algorithm.

    A row of the DP table is stored as one bit per column, cleared where the length increases, so
    each step is a single addition. Wide rows are processed in strips, with carries propagated
    from one strip to the next.
    """
    lengths, carries = [0], [0] * len(left)
    for start in range(0, len(right), _STRIP_LINES):
        strip = right[start : start + _STRIP_LINES]
        match_masks = {}
        for column, item in enumerate(strip):
            match_masks[item] = match_masks.get(item, 0) | 1 << column
        row = full_mask = (1 << len(strip)) - 1
        for i, item in enumerate(left):
            matches = row & match_masks.get(item, 0)
            total = row + matches + carries[i]
            row, carries[i] = (total | row - matches) & full_mask, total >> len(strip)
        for column in range(len(strip)):
            lengths.append(lengths[-1] + 1 - (row >> column & 1))
    return lengths


def _common_path_depth(path: str, other_path: str) -> int:
    return len(commonprefix([re.split("[/?]", path), re.split("[/?]", other_path)]))


def _parse_url(url: Column) -> tuple[Column, Column]:
    host, path = (F.regexp_extract(null_to_empty(url), _URL, group) for group in (1, 2))
    return F.regexp_replace(F.lower(host), r"^www\.|:\d*$", "").alias(
        "host"
    ), path.alias("path")


def _find_neighbours(outlines: DataFrame, store: Store) -> DataFrame:
    """Return each page's `key`, row `count`, `path` and adjacent `neighbours` on the same host."""
    pages = store(outlines.groupBy("key", "host", "path", "outline").count())
    position = F.col("position")
    run_ids = [F.floor((position + step) / _RUN_PAGES) for step in (-1, 0, 1)]
    run_window = Window.partitionBy("run").orderBy("position")
    page = F.struct("host", "path", "outline")
    host = F.nullif("host", F.lit(""))
    return (
        with_positions(pages, ["host", "path", "key"], store)
        .withColumn("run", F.explode(F.array_distinct(F.array(*run_ids))))
        .withColumn(
            "beside",
            F.array(F.lag(page).over(run_window), F.lead(page).over(run_window)),
        )
        .filter(F.col("run") == run_ids[1])
        .withColumn(
            "neighbours", F.filter("beside", lambda other: other["host"] == host)
        )
        .select("key", "count", "path", "neighbours")
    )


def _parse_pages(pages: pa.Array) -> Iterator[list[Line]]:
    encoded = (html.as_py() or b"" for html in pages.cast(pa.large_binary()))
    return (parse_page_lines(html.decode(errors="replace")) for html in encoded)


def _extract_outline(html: Column) -> Column:
    @F.arrow_udf("array<int>")
    def outline_udf(pages: pa.Array) -> pa.Array:
        return pa.array(map(outline_of, _parse_pages(pages)), pa.list_(pa.int32()))

    return outline_udf(html)


def _extract_packed_lines(html: Column) -> Column:
    @F.arrow_udf("binary")
    def pack_lines_udf(pages: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        texts = (
            "\n".join(kind + text for kind, text in lines)
            for lines in _parse_pages(pages)
        )
        return pa.array((compress(text.encode()) for text in texts), pa.binary())

    return pack_lines_udf(html)


def _extract_main_text(*columns: str) -> Column:
    @F.arrow_udf("text string, n_shared_lines long")
    def main_text_udf(
        packed: pa.Array, paths: pa.Array, neighbours: pa.Array
    ) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress

        def extract_page(
            page: pa.Scalar, path: str, neighbour_rows: list[dict]
        ) -> tuple[bytes, int]:
            raw_lines = decompress(page.as_py()).decode().split("\n")
            lines = [Line(raw[0], raw[1:]) for raw in raw_lines if raw]
            page_neighbours = [
                Neighbour(_common_path_depth(path, row["path"]), row["outline"])
                for row in neighbour_rows
            ]
            main_lines, n_shared = extract_main_lines(lines, page_neighbours)
            return " ".join(main_lines).encode(), n_shared

        results = map(
            extract_page,
            packed,
            paths.to_pylist(),
            (rows.as_py() for rows in neighbours),
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_shared_lines": pa.int64()})
        )

    return main_text_udf(*columns)
