"""Extract the main text of web pages by diffing them against their nearest neighbors on the same host.

Pages with similar URL paths tend to share a template. Each host's pages are therefore sorted by path, each
page's lines are aligned with those of the previous and next page by longest common subsequence (LCS), and the
aligned lines are removed. Near-duplicates of the page are skipped, as far as the host's first or last page.

Diffing misses boilerplate that varies between pages, such as ads and reader comments, and it would remove a
sentence that two articles happen to share. Markup resolves these cases where available: lines marked as
boilerplate are also removed, and paragraphs inside an explicitly marked article are kept.
"""

from itertools import compress

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    lead,
    lit,
    lower,
    min_by,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from samplelake.llm.corpus import (
    with_row_index,
    with_running_total,
    stage,
    utf8_bytes,
    make_scalar_udf,
    with_struct_fields,
)
from samplelake.llm.markup import FURNITURE, PARAGRAPH, parse_page
from samplelake.operators.joins import join_null_safe
from samplelake.workspace import materialize_step

# Neighbors compared individually in each direction. Beyond this, only the nearest page of each group of
# consecutive duplicates is compared.
NEIGHBOR_RADIUS = 3

# Sorted pages are compared in window partitions of this size, so a large host is spread across all tasks.
RUN_PAGES = 64

# A neighbor is a duplicate if it contains more than this fraction of the page's text. The lower threshold
# applies when the titles match.
DUPLICATE_THRESHOLD = 0.95
SAME_TITLE_THRESHOLD = 0.5

HOST_AND_PATH_PATTERN = (
    r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)"
)

OUTLINE_SCHEMA = (
    "title long, hashes array<long>, sizes array<int>, kinds array<tinyint>"
)
SEARCH_STATE_SCHEMA = "deleted array<int>, lacking array<int>, border boolean"
CLASSIFICATION_SCHEMA = f"kept array<boolean>, n_shared_lines int, n_marked_lines int, {SEARCH_STATE_SCHEMA}"
RESULT_COLUMNS = ("key", "kept", "n_shared_lines", "n_marked_lines")
DIRECTIONS = (-1, 1)


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``, the article's blocks in document order with whitespace normalized.

    ``n_shared_lines`` counts the lines removed by diffing, and ``n_marked_lines`` those removed by markup
    alone. A null ``html`` yields empty text, and long pages are never truncated. A page has no neighbors if
    its ``url`` is null or it is the only page on its host. Ties on path are broken by hash. Duplicate rows are
    treated as one page, and each receives its text. Other columns are preserved unless an output column
    overwrites them.
    """
    spark = pages_df.sparkSession
    url = coalesce(col("url").cast("string"), lit(""))
    key = struct(
        xxhash64(url).alias("url"), xxhash64(utf8_bytes("html")).alias("html")
    ).alias("key")
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    outline = make_scalar_udf(spark, _build_outline, OUTLINE_SCHEMA)(
        utf8_bytes("html")
    ).alias("outline")
    outlines_df = pages_df.select(
        key, lower(host).alias("host"), path.alias("path"), outline
    ).dropDuplicates(["key"])
    classified_df = materialize_step(
        spark,
        lambda: _differenced(
            with_row_index(stage(outlines_df), ["host", "path", "key"])
        ),
    )

    # The sort carried only line hashes. Reparse the text here so that it is shuffled once, compressed.
    lines = make_scalar_udf(spark, _compress_candidate_lines, "lines binary")(
        utf8_bytes("html")
    )["lines"].alias("lines")
    joined_df = pages_df.select(
        key, lines, struct("*").dropFields("html").alias("row")
    ).join(classified_df, "key")
    joined_df = with_struct_fields(
        joined_df,
        make_scalar_udf(spark, _join_kept_lines, "text string")(
            struct("lines", "kept")
        ),
    )
    row = col("row").withField("text", col("text"))
    for count_column in ("n_shared_lines", "n_marked_lines"):
        row = row.withField(count_column, col(count_column))
    return joined_df.select(row.alias("row")).select("row.*")


def longest_common_subsequence(sequence: list[int], other: list[int]) -> list[int]:
    """Return the indices in ``sequence`` of an LCS with ``other``, using linear space (Hirschberg, 1975)."""
    common_items = set(sequence).intersection(other)
    indices = [i for i, item in enumerate(sequence) if item in common_items]
    sequence, other = [sequence[i] for i in indices], [
        item for item in other if item in common_items
    ]
    min_len = min(len(sequence), len(other))
    prefix_len = next((i for i in range(min_len) if sequence[i] != other[i]), min_len)
    suffix_len = next(
        (i for i in range(min_len - prefix_len) if sequence[~i] != other[~i]),
        min_len - prefix_len,
    )
    sequence, other = (
        sequence[prefix_len : len(sequence) - suffix_len],
        other[prefix_len : len(other) - suffix_len],
    )
    if len(sequence) > 1 and other:
        mid = len(sequence) // 2
        split = int(
            np.argmax(
                _lcs_lengths(sequence[:mid], other)
                + _lcs_lengths(sequence[mid:][::-1], other[::-1])[::-1]
            )
        )
        right_lcs = longest_common_subsequence(sequence[mid:], other[split:])
        inner_lcs = [
            *longest_common_subsequence(sequence[:mid], other[:split]),
            *(mid + i for i in right_lcs),
        ]
    else:
        inner_lcs = [0] if sequence and sequence[0] in other else []
    return [
        *indices[:prefix_len],
        *(indices[prefix_len + i] for i in inner_lcs),
        *indices[len(indices) - suffix_len :],
    ]


def _lcs_lengths(sequence: list[int], other: list[int]) -> np.ndarray:
    """Return the LCS length of ``sequence`` and each prefix of ``other``."""
    other_items = np.array(other)
    lengths = np.zeros(len(other) + 1, np.int32)
    for item in sequence:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other_items == item))
        )
    return lengths


def _build_outline(page: bytes) -> tuple:
    title, lines = parse_page(page.decode(errors="replace"))
    hashes = [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
    sizes = [len(line.text) for line in lines]
    kinds = [line.kind for line in lines]
    return (
        xxhash.xxh3_64_intdigest(title.encode()) >> 1 if title else None,
        hashes,
        sizes,
        kinds,
    )


def _compress_candidate_lines(page: bytes) -> tuple[bytes]:
    """Compress a page's lines, replacing boilerplate lines with empty strings."""
    _, lines = parse_page(page.decode(errors="replace"))
    return (
        zstandard.compress(
            "\n".join(
                "" if line.kind == FURNITURE else line.text for line in lines
            ).encode(),
            1,
        ),
    )


def _join_kept_lines(page: dict) -> tuple[str]:
    return (
        " ".join(
            compress(
                zstandard.decompress(page["lines"]).decode().split("\n"), page["kept"]
            )
        ),
    )


def _differenced(ranked: DataFrame) -> DataFrame:
    """Determine which lines of each page to keep. Pages near a partition edge are replicated to the adjacent one."""
    run_ids_sql = f"sequence(greatest(before - {NEIGHBOR_RADIUS}, 0) div {RUN_PAGES}, (before + {NEIGHBOR_RADIUS}) div {RUN_PAGES})"
    run_window = Window.partitionBy("run").orderBy("before")
    page = struct("host", "outline.title", "outline.hashes")

    def get_neighbors(direction: int) -> Column:
        return array(
            *(
                lead(page, direction * distance).over(run_window)
                for distance in range(1, NEIGHBOR_RADIUS + 1)
            )
        )

    neighbors_df = (
        ranked.withColumn("run", explode(expr(run_ids_sql)))
        .withColumn("sides", array(*map(get_neighbors, DIRECTIONS)))
        .withColumn("previous", lag("outline").over(run_window))
        .filter(f"run = before div {RUN_PAGES}")
        .withColumn(
            "sides",
            expr(
                "transform(sides, side -> filter(side, other -> other.host = nullif(host, '')))"
            ),
        )
    )
    classify_udf = make_scalar_udf(
        ranked.sparkSession, _classify_lines, CLASSIFICATION_SCHEMA
    )
    classified_df = with_struct_fields(
        neighbors_df, classify_udf(struct("outline.*", "sides", "previous"))
    )
    classified_df = stage(
        classified_df.select(
            *RESULT_COLUMNS,
            "deleted",
            "lacking",
            "border",
            col("before").alias("place"),
        )
    )
    # Staging gives Spark size statistics, so a small set of pending pages is joined without shuffling all outlines.
    pending_df = stage(
        classified_df.filter("size(lacking) > 0").select("place", "deleted")
    )
    if pending_df.isEmpty():
        return classified_df.select(*RESULT_COLUMNS)

    pages_df = ranked.selectExpr("before AS place", "key", "host", "outline")
    pending_df = stage(pages_df.join(pending_df, "place"))
    neighbors_by_page = _find_distant_neighbors(
        pending_df, classified_df, pages_df
    ).groupBy("place")
    pending_df = pending_df.join(
        neighbors_by_page.agg(collect_list(array("partner")).alias("sides")),
        "place",
        "left",
    )
    reclassified_df = stage(
        with_struct_fields(
            pending_df, classify_udf(struct("outline.*", "sides", "deleted"))
        ).select(*RESULT_COLUMNS)
    )
    return (
        classified_df.filter("size(lacking) = 0")
        .select(*RESULT_COLUMNS)
        .union(reclassified_df)
    )


def _find_distant_neighbors(
    pending_df: DataFrame, classified_df: DataFrame, pages_df: DataFrame
) -> DataFrame:
    """Return ``(place, partner)`` rows with the nearest non-duplicate outline in each unresolved direction.

    The search steps through the boundaries between groups of duplicates, doubling its range on each iteration.
    """
    markers_df = classified_df.filter("border OR size(lacking) > 0").select(
        "place", "border", "lacking"
    )
    markers_df = with_running_total(markers_df, ["place"], col("border").cast("int"))
    boundaries_df = stage(
        markers_df.filter("border").selectExpr("before AS number", "place AS border")
    )
    searches_df = markers_df.selectExpr(
        "place", "before + int(border) AS passed", "explode(lacking) AS direction"
    )
    searches_df = stage(
        searches_df.join(pending_df.select("place", "host", "outline"), "place")
    )
    lookup_df = pages_df.selectExpr("place AS other", "host", "outline AS partner")
    is_different_udf = make_scalar_udf(
        pages_df.sparkSession, _is_different_article, "differs boolean"
    )

    result_df = None
    start_step = 0
    end_step = NEIGHBOR_RADIUS
    while True:
        steps_df = searches_df.selectExpr(
            "*", f"explode(sequence({start_step}, {end_step - 1})) AS step"
        )
        steps_df = steps_df.withColumn(
            "number", expr("if(direction > 0, passed + step, passed - 1 - step)")
        )
        steps_df = join_null_safe(steps_df, boundaries_df, ["number"]).withColumn(
            "other", expr("border + least(direction, 0)")
        )
        candidates_df = lookup_df.join(
            stage(steps_df.select("other").distinct()), "other", "left_semi"
        )
        pairs_df = join_null_safe(steps_df, candidates_df, ["other", "host"])
        pairs_df = with_struct_fields(
            pairs_df, is_different_udf(struct("outline", "partner"))
        )
        nearest = min_by("partner", when(col("differs"), col("step"))).alias("partner")
        progress_df = stage(
            pairs_df.groupBy("place", "direction").agg(
                nearest, F.max("step").alias("step")
            )
        )
        resolved_df = progress_df.filter("partner IS NOT NULL").select(
            "place", "partner"
        )
        result_df = resolved_df if result_df is None else result_df.union(resolved_df)
        unresolved_df = progress_df.filter(f"partner IS NULL AND step = {end_step - 1}")
        if unresolved_df.isEmpty():
            return result_df
        searches_df = stage(
            searches_df.join(unresolved_df, ["place", "direction"], "left_semi")
        )
        start_step = end_step
        end_step = 2 * end_step


def _find_shared_lines(page: dict, other: dict) -> list[int] | None:
    """Return the indices of the lines of ``page`` that align with ``other``, or None if ``other`` is a duplicate."""
    sizes = [
        0 if kind == FURNITURE else size
        for size, kind in zip(page["sizes"], page["kinds"])
    ]
    shared_lines = longest_common_subsequence(page["hashes"], other["hashes"])
    same_title = page["title"] is not None and page["title"] == other["title"]
    max_shared_size = (
        SAME_TITLE_THRESHOLD if same_title else DUPLICATE_THRESHOLD
    ) * sum(sizes)
    return (
        shared_lines if sum(sizes[i] for i in shared_lines) <= max_shared_size else None
    )


def _is_different_article(pair: dict) -> tuple[bool]:
    return (_find_shared_lines(pair["outline"], pair["partner"]) is not None,)


def _classify_lines(page: dict) -> tuple:
    """Classify a page's lines as kept or removed, returning the fields of ``CLASSIFICATION_SCHEMA``.

    ``lacking`` lists the directions in which all ``NEIGHBOR_RADIUS`` neighbors are duplicates, and ``border``
    marks the start of a new group of duplicates.
    """
    kinds = page["kinds"]
    neighbor_lists = page["sides"] or []
    deleted_lines = set(page.get("deleted", ()))
    unresolved_directions = []
    is_boundary = False
    for direction, neighbors in zip(DIRECTIONS, neighbor_lists):
        num_duplicates = 0
        for neighbor in neighbors:
            if (shared_lines := _find_shared_lines(page, neighbor)) is not None:
                deleted_lines.update(i for i in shared_lines if kinds[i] != PARAGRAPH)
                break
            num_duplicates += 1
        if num_duplicates == NEIGHBOR_RADIUS:
            unresolved_directions.append(direction)
        if direction < 0 and neighbors and page.get("previous"):
            is_boundary = (
                not num_duplicates
                or _find_shared_lines(page["previous"], page) is not None
            )
    keep_mask = [
        kind != FURNITURE and i not in deleted_lines for i, kind in enumerate(kinds)
    ]
    return (
        keep_mask,
        len(deleted_lines),
        keep_mask.count(False) - len(deleted_lines),
        sorted(deleted_lines) if unresolved_directions else [],
        unresolved_directions,
        is_boundary,
    )
