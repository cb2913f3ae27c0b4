"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages on the same host with adjacent paths nearly always share a template. Their lines are aligned by longest common
subsequence (LCS), and shared lines are removed. Markup handles the two cases that diffing cannot: boilerplate that
varies between pages, such as adverts and comments, and paragraphs that legitimately appear in two articles.
Pages are paired and aligned using line fingerprints, which avoids shuffling their text.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.batches import in_batches, slice_text_batches, sanitize_text
from roadpulse.llm.html_lines import FURNITURE, PROSE, UNMARKED, text_lines
from roadpulse.llm.urls import extract_host, extract_path
from roadpulse.operators.joins import join_lookup, join_salted
from roadpulse.operators.ranking import first_per_key, number_rows
from roadpulse.scratch import materialize, scratch_path

# If less than this fraction of a page's text is unmatched, the neighbour is a near-duplicate and reveals no template.
_OWN_SHARE_OF_COPY = 0.1
# Number of lines aligned at a time. Bitmask memory usage is quadratic in this value.
_STRIPE_LINES = 8192


def find_lcs_positions(lines: Sequence[int], other_lines: Sequence[int]) -> set[int]:
    """Return the positions in `lines` of a longest common subsequence with `other_lines`.

    Each dynamic programming row is a bit vector with a 0 wherever the LCS length increases (Hyyrö, "Bit-parallel
    LCS-length computation revisited", 2004). Hirschberg's algorithm recovers the alignment without storing the table.
    """
    other_set, line_set = set(other_lines), set(lines)
    positions = [pos for pos, line in enumerate(lines) if line in other_set]
    return set(
        _align_lines(
            [lines[pos] for pos in positions],
            positions,
            [line for line in other_lines if line in line_set],
        )
    )


def _compute_lcs_prefix_lengths(lines: list[int], other_lines: list[int]) -> list[int]:
    """Return the LCS length between `other_lines` and each prefix of `lines`."""
    lengths, carries = [0], [0] * len(other_lines)
    for start in range(0, len(lines), _STRIPE_LINES):
        stripe = lines[start : start + _STRIPE_LINES]
        match_masks = {}
        for pos, line in enumerate(stripe):
            match_masks[line] = match_masks.get(line, 0) | 1 << pos
        row = full_mask = (1 << len(stripe)) - 1
        for i, line in enumerate(other_lines):
            matches = row & match_masks.get(line, 0)
            if matches or carries[i]:
                total = row + matches + carries[i]
                row, carries[i] = (total | (row - matches)) & full_mask, total >> len(
                    stripe
                )
        for bit in reversed(f"{row:0{len(stripe)}b}"):
            lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def _align_lines(
    lines: list[int], positions: list[int], other_lines: list[int]
) -> list[int]:
    if not lines or lines == other_lines:
        return positions
    if len(other_lines) <= 1:
        return [pos for pos, line in zip(positions, lines) if line in other_lines][:1]
    first_half = other_lines[: len(other_lines) // 2]
    second_half = other_lines[len(other_lines) // 2 :]
    prefix_lengths = _compute_lcs_prefix_lengths(lines, first_half)
    suffix_lengths = _compute_lcs_prefix_lengths(lines[::-1], second_half[::-1])[::-1]
    split = max(
        range(len(lines) + 1), key=lambda i: prefix_lengths[i] + suffix_lengths[i]
    )
    return _align_lines(lines[:split], positions[:split], first_half) + _align_lines(
        lines[split:], positions[split:], second_half
    )


def _find_template_lines(
    lines: list[int], weights: list[int], neighbours: list[list[int] | None]
) -> list[int]:
    """Return the positions of lines shared with every neighbour, ignoring near-duplicates and those with no overlap."""
    alignments = [
        find_lcs_positions(lines, neighbour) for neighbour in neighbours if neighbour
    ]
    max_shared_weight = (1 - _OWN_SHARE_OF_COPY) * sum(weights)
    candidates = [
        positions
        for positions in alignments
        if positions and sum(weights[pos] for pos in positions) <= max_shared_weight
    ]
    return sorted(set.intersection(*candidates)) if candidates else []


def _parse_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        pages = list(map(text_lines, batch["text"].to_pylist()))
        lines = pa.array(
            [[text for text, _ in page] for page in pages], pa.list_(pa.string())
        )
        kinds = pa.array(
            [[kind for _, kind in page] for page in pages], pa.list_(pa.int8())
        )
        yield batch.drop_columns("text").append_column("lines", lines).append_column(
            "kinds", kinds
        )


def _diff_page_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch[name] for name in ("prints", "weights", "before", "after")))
        shared = (
            _find_template_lines(
                fingerprints.as_py(), weights.as_py(), [before.as_py(), after.as_py()]
            )
            for fingerprints, weights, before, after in rows
        )
        yield batch.select(["version"]).append_column(
            "shared", pa.array(shared, pa.list_(pa.int32()))
        )


def _parse_pages(pages: DataFrame, trust_markup: bool) -> DataFrame:
    """Parse each page into lines and their fingerprints. Rows with the same host, path and lines share a `version`."""
    raw_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        sanitize_text("html"),
    )
    parsed = in_batches(
        raw_pages,
        _parse_page_batches,
        "page_id bigint, url string, lines array<string>, kinds array<tinyint>",
    )
    if not trust_markup:
        parsed = parsed.withColumn(
            "kinds", F.array_repeat(F.lit(UNMARKED), F.size("lines"))
        )
    columns = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "prints": F.transform("lines", lambda line: F.xxhash64(line)),
        "weights": F.zip_with(
            "lines",
            "kinds",
            lambda line, kind: F.length(line) * (kind != FURNITURE).cast("int"),
        ),
    }
    version = F.struct(
        F.xxhash64("host", "path").alias("address"),
        F.xxhash64("prints", "weights").alias("content"),
    )
    parsed = parsed.withColumns(columns).withColumn("version", version)
    path = scratch_path(pages.sparkSession, "lines")
    # This table holds the full text, so use stronger compression than for other scratch tables.
    parsed.write.parquet(path, compression="zstd")
    return pages.sparkSession.read.schema(parsed.schema).parquet(path)


def _find_shared_lines(parsed: DataFrame) -> DataFrame:
    """Return `shared` line positions for each `version` that has any. URL ranking is distributed regardless of host."""
    eligible_pages = parsed.where("host IS NOT NULL AND size(prints) > 0")
    unique_urls = first_per_key(
        eligible_pages.select("host", "path", "version", "prints"),
        ["host", "path"],
        "version",
    )
    ranked = number_rows(unique_urls, ["host", "path"], "rank")
    with_neighbours = ranked.select("host", "rank", "version.address")
    for side, offset in (("before", 1), ("after", -1)):
        neighbours = ranked.select(
            "host", (F.col("rank") + offset).alias("rank"), F.col("prints").alias(side)
        )
        with_neighbours = with_neighbours.join(neighbours, ["host", "rank"], "left")
    versions = eligible_pages.select(
        "version", "version.address", "prints", "weights"
    ).distinct()
    pairs = join_salted(
        materialize(versions),
        with_neighbours.select("address", "before", "after"),
        ["address"],
    )
    shared = in_batches(
        pairs,
        _diff_page_batches,
        "version struct<address: bigint, content: bigint>, shared array<int>",
    )
    return materialize(shared.where("size(shared) > 0"))


def extract_main_text(
    pages: DataFrame, trust_markup: bool = True, separator: str = "\n"
) -> DataFrame:
    """Return the main `text`, `n_lines` and `n_shared_lines` for each row of `pages` (`page_id`, `url`, `html`).

    A line is shared if it appears in both the previous and next page on the same host, ordered by path. With
    `trust_markup`, marked boilerplate and anything outside a declared article are removed even if not shared, and the
    article's paragraphs and headings are kept even if shared. The remaining lines are joined with `separator`.

    Null or empty HTML produces empty text, and long pages are not truncated. A page with no URL, or the only page on
    its host, has no shared lines. Pages with the same host and path, including duplicate rows, are all returned and
    are not compared with each other. Null ids are preserved and other columns are ignored. Empty input returns no rows.
    """
    parsed = _parse_pages(pages, trust_markup)
    contents = parsed.select("page_id", "url", "lines", "kinds", "version")
    joined = join_lookup(contents, _find_shared_lines(parsed), ["version"], "left")
    shared = F.coalesce("shared", F.array())
    candidates = F.array_compact(
        F.transform("kinds", lambda kind, pos: F.when(kind != FURNITURE, pos))
    )
    content_positions = F.array_except(
        candidates, F.filter(shared, lambda pos: F.col("kinds")[pos] != PROSE)
    )
    text = F.array_join(
        F.transform(content_positions, lambda pos: F.col("lines")[pos]), separator
    )
    counts = F.size("lines").alias("n_lines"), F.size(shared).alias("n_shared_lines")
    return joined.select("page_id", "url", text.alias("text"), *counts)
