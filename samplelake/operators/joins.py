"""Skew-tolerant joins that stay correct and parallel when one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, least, xxhash64

from samplelake.functions.values import quoted
from samplelake.operators.frames import union_all
from samplelake.workspace import materialize, task_count

# A key with more join output rows than this is salted into buckets (cells) of about this many rows.
CELL_ROWS = 100_000

# Up to this many hot keys are broadcast; beyond that, a shuffle join is used.
MAX_BROADCAST_HOT_KEYS = 100_000

# Approximate number of rows on each side of a tile in a many-to-many join.
TILE_ROWS = 256

# Cells and tiles have small inputs but large outputs, so the task count is derived from how many there are.
CELLS_PER_TASK = 50
MAX_TASKS = 50_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. The output key columns come from ``left``.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    shuffle, and adaptive query execution only splits a skewed partition when each side has its own shuffle.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def count_rows_per_key(
    dfs: Sequence[DataFrame], key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Count the rows per key of each DataFrame into ``count_cols``, in one shuffle. Nulls count as one key."""
    tagged = union_all(
        df.selectExpr(quoted(key), f"{side} AS _side") for side, df in enumerate(dfs)
    )
    count_exprs = (
        expr(f"count_if(_side = {side}) AS {name}")
        for side, name in enumerate(count_cols)
    )
    return tagged.groupBy(quoted(key)).agg(*count_exprs)


def join_cardinality_sql(counts: Sequence[str]) -> str:
    """Return SQL for a key's output row count in a chain of left joins, given its count in each input."""
    return " * ".join([counts[0], *(f"greatest({count}, 1)" for count in counts[1:])])


def left_join_chain(
    left: DataFrame,
    right_inputs: Sequence[tuple[DataFrame, tuple[str, str]]],
    key: str,
    *,
    match_null_keys: bool = True,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Left-join ``left`` to each of ``right_inputs`` in turn on ``key``, keeping every combination of matches.

    Each right DataFrame is paired with two suffixes. When a name collides with the columns joined so far,
    the first suffix is appended to the left column and the second to the right column.

    Every input is shuffled once. Spark cannot split a key that is skewed on the right side of a left join,
    or one whose matches fan out, so these hot keys are detected from row counts and salted across a grid
    of cells. All other keys use a regular join.
    """
    dfs = _resolve_column_collisions(left, right_inputs, key)
    if not match_null_keys:
        dfs[1:] = [df.filter(col(quoted(key)).isNotNull()) for df in dfs[1:]]
    count_cols = [f"_count_{side}" for side in range(len(dfs))]
    cardinality_sql = join_cardinality_sql(
        [f"double({count_col})" for count_col in count_cols]
    )
    hot_keys = count_rows_per_key(dfs, key, count_cols).filter(
        f"{cardinality_sql} > {cell_rows}"
    )
    hot_key_rows = hot_keys.limit(MAX_BROADCAST_HOT_KEYS + 1).collect()
    if not hot_key_rows:
        return _sort_merge_join(dfs, key)
    if len(hot_key_rows) <= MAX_BROADCAST_HOT_KEYS:
        hot_keys = left.sparkSession.createDataFrame(hot_key_rows, hot_keys.schema)
    grids = materialize(_build_salt_grids(hot_keys, key, count_cols, cell_rows))
    num_tasks = _num_tasks_for_cells(grids, grids.agg(F.sum("_cells")).first()[0])
    grids = broadcast(grids) if len(hot_key_rows) <= MAX_BROADCAST_HOT_KEYS else grids
    non_skewed_df = _sort_merge_join(
        [join_null_safe(df, grids, [key], "left_anti") for df in dfs], key
    )
    return non_skewed_df.union(_salted_join(dfs, key, grids, num_tasks))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: tuple[str, str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join on ``key``, splitting large key groups into tiles spread across tasks.

    ``id_cols`` names a column on each side that identifies the rows within a group. Each side of a large
    group is hashed into slices by that column, and each pair of slices is joined in its own tile. Both
    inputs are read twice, first to compute the group sizes.
    """
    sizes = count_rows_per_key([left, right], key, ["_left", "_right"]).filter(
        f"double(_left) * _right > {tile_rows**2}"
    )
    grids = sizes.selectExpr(
        key,
        f"ceil(_left / {tile_rows}) AS _rows",
        f"ceil(_right / {tile_rows}) AS _columns",
    )
    num_tiles = grids.selectExpr("sum(_rows * _columns)").first()[0]
    if not num_tiles:
        return join_null_safe(left, right.hint("merge"), [key])
    grids, num_tasks = materialize(grids), _num_tasks_for_cells(left, num_tiles)

    def replicate_to_tiles(df: DataFrame, tile_ids_sql: str) -> DataFrame:
        replicated = join_null_safe(df, grids, [key], "left").selectExpr(
            "*", f"explode_outer({tile_ids_sql}) AS _number"
        )
        return replicated.selectExpr(
            *df.columns, f"struct({key}, _number) AS _tile"
        ).repartition(num_tasks, "_tile")

    row_start = f"pmod(xxhash64({id_cols[0]}), _rows) * _columns"
    left_tiled = replicate_to_tiles(
        left, f"sequence({row_start}, {row_start} + _columns - 1)"
    )
    right_tiled = replicate_to_tiles(
        right,
        f"sequence(pmod(xxhash64({id_cols[1]}), _columns), _rows * _columns - 1, _columns)",
    )
    return left_tiled.join(right_tiled.drop(key).hint("merge"), "_tile").drop("_tile")


def expand_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand results for pairs of groups ``(a, b)`` to all pairs of their members, with ``a < b``.

    ``members`` has two columns, a group and a member. A group paired with itself yields the pairs within it.
    This lets a pairwise job compute its result once per group of duplicates.
    """
    left_expanded = materialize(
        join_null_safe(members.toDF("a", "_one"), pairs.hint("merge"), ["a"])
    )
    return (
        tiled_join(left_expanded, members.toDF("b", "_other"), "b", ("_one", "_other"))
        .filter("a != b OR _one < _other")
        .withColumns({"a": least("_one", "_other"), "b": greatest("_one", "_other")})
        .select(pairs.columns)
    )


def _num_tasks_for_cells(df: DataFrame, num_cells: int) -> int:
    return max(task_count(df.sparkSession), min(num_cells // CELLS_PER_TASK, MAX_TASKS))


def _resolve_column_collisions(
    left: DataFrame, right_inputs: Sequence[tuple[DataFrame, tuple[str, str]]], key: str
) -> list[DataFrame]:
    """Return the DataFrames with colliding columns suffixed. Names are case-insensitive, as in Spark."""

    def add_suffix(columns: list[str], collisions: set[str], suffix: str) -> list[str]:
        return [
            name + suffix if name.lower() in collisions else name for name in columns
        ]

    column_lists = [left.columns]
    for right, (left_suffix, right_suffix) in right_inputs:
        existing_names = {
            name.lower() for columns in column_lists for name in columns
        } - {key.lower()}
        collisions = existing_names & {name.lower() for name in right.columns}
        column_lists = [
            add_suffix(columns, collisions, left_suffix) for columns in column_lists
        ]
        column_lists.append(add_suffix(right.columns, collisions, right_suffix))

    output_names = [
        name.lower()
        for columns in column_lists
        for name in columns
        if name.lower() != key.lower()
    ]
    if duplicates := sorted(
        {name for name in output_names if output_names.count(name) > 1}
    ):
        raise ValueError(
            f"these columns collide even with their suffixes: {', '.join(duplicates)}"
        )
    return [
        df.toDF(*columns)
        for df, columns in zip(
            [left, *(right for right, _ in right_inputs)], column_lists
        )
    ]


def _build_salt_grids(
    hot_keys: DataFrame, key: str, count_cols: Sequence[str], cell_rows: int
) -> DataFrame:
    """Compute each hot key's number of slices per input (``_slices``) and their product (``_cells``).

    All inputs use the same slice length, the largest that keeps a cell within ``cell_rows``. Inputs with
    fewer rows than that are not split, which minimises row replication.
    """
    sizes_sql = ", ".join(f"greatest({count_col}, 1)" for count_col in count_cols)
    row_budget_sql, length_exprs = str(cell_rows), []
    for num_unsplit in range(len(count_cols)):
        length_exprs.append(
            f"pow({row_budget_sql}, 1 / {len(count_cols) - num_unsplit})"
        )
        row_budget_sql += f" / sort_array(_sizes)[{num_unsplit}]"
    return (
        hot_keys.selectExpr(quoted(key), f"array({sizes_sql}) AS _sizes")
        .selectExpr("*", f"array_max(array({', '.join(length_exprs)})) AS _length")
        .selectExpr(
            quoted(key), "transform(_sizes, size -> ceil(size / _length)) AS _slices"
        )
        .selectExpr(
            "*", "aggregate(_slices, 1L, (cells, slices) -> cells * slices) AS _cells"
        )
    )


def _sort_merge_join(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join the DataFrames in order, using sort-merge joins so that each input is shuffled only once."""
    joined = dfs[0]
    for df in dfs[1:]:
        joined = join_null_safe(joined, df.hint("merge"), [key], "left")
    return joined


def _salted_join(
    dfs: Sequence[DataFrame], key: str, grids: DataFrame, num_tasks: int
) -> DataFrame:
    """Join the hot keys by cell. Each combination of slices, and therefore of rows, is in exactly one cell."""
    salted_dfs = [
        _replicate_to_cells(df, side, key, grids).repartition(num_tasks, "_cell")
        for side, df in enumerate(dfs)
    ]
    joined = salted_dfs[0].withColumnRenamed("_slices", "_grid")
    for side, df in enumerate(salted_dfs[1:], 1):
        joined = joined.join(df.drop(key).hint("merge"), "_cell", "left")
        # Drop unmatched rows caused by an empty slice, since the key still has matches in other slices.
        joined = joined.filter(f"_grid[{side}] = 1 OR _slices IS NOT NULL").drop(
            "_slices"
        )
    return joined.drop("_cell", "_grid")


def _replicate_to_cells(
    df: DataFrame, side: int, key: str, grids: DataFrame
) -> DataFrame:
    """Replicate each row of a hot key to every cell that contains its slice.

    A cell ID is a mixed-radix number with one digit per input: its slice index. Rows are salted by position,
    which spreads even exact duplicates. Sorting first keeps the positions deterministic across task retries.
    """
    sorted_df = join_null_safe(df, grids, [key]).sortWithinPartitions(
        xxhash64(*map(quoted, df.columns))
    )
    salted = sorted_df.selectExpr(
        "*", "xxhash64(monotonically_increasing_id()) AS _salt"
    )
    num_slices = f"_slices[{side}]"
    stride = (
        "("
        + " * ".join(["1L", *(f"_slices[{prev_side}]" for prev_side in range(side))])
        + ")"
    )
    cell_id = f"_others % {stride} + {stride} * (pmod(_salt, {num_slices}) + {num_slices} * (_others div {stride}))"
    return (
        salted.selectExpr(
            "*", f"explode(sequence(0, _cells div {num_slices} - 1)) AS _others"
        )
        .selectExpr("*", f"struct({quoted(key)} AS key, {cell_id} AS number) AS _cell")
        .drop("_salt", "_others", "_cells")
    )
