"""Line-level deduplication with sliding windows, to remove boilerplate such as menus and footers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from swathbook.llm.frames import (
    DOCUMENT_KEY,
    join_salted,
    pack_with_document_key,
    let,
    collect_salts,
    stage_and_free_shuffles,
    unpack_rows,
    with_salt,
)

_WINDOW_HASH_COLUMNS = ["hash_high", "hash_low"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line covered by a duplicate window of ``window_lines`` consecutive lines.

    Lines are split on ``\\n`` and must match exactly; windows are compared by 128-bit hashes. The first occurrence of
    a window (by ``doc_id``, then line) is the original, and all later ones are duplicates, even within the same
    document. Whitespace-only windows are ignored. Duplicates are detected on the input, before any line is removed.

    Returns every row with its deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed_lines`` (merged,
    zero-based, end-exclusive ranges). A null text stays null and has zero lines. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by hash, and null ids
    sort last.

    Duplicate detection shuffles only hashes. The texts are shuffled once, to remove the lines.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    docs = pack_with_document_key(docs)
    lines = split("row.text", "\n")
    duplicates_by_doc = _find_duplicate_windows(
        _windows(docs, lines, window_lines)
    ).groupBy(*DOCUMENT_KEY)
    ranges_df = duplicates_by_doc.agg(
        _merge_window_ranges(collect_set("line"), window_lines).alias("ranges")
    )

    ranges = coalesce("ranges", array())
    return unpack_rows(
        docs.join(ranges_df, DOCUMENT_KEY, "left"),
        text=when(isnull("ranges"), col("row.text")).otherwise(
            _remove_line_ranges(lines, ranges)
        ),
        n_lines=coalesce(array_size(lines), lit(0)).cast("long"),
        n_removed=aggregate(
            ranges, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ).cast("long"),
        removed_lines=ranges,
    )


def _windows(docs: DataFrame, lines: Column, size: int) -> DataFrame:
    """Return the hash and starting line index of every non-blank window."""

    def hash_window(window: Column) -> Column:
        hash_columns = (
            xxhash64(lit(seed), window).alias(name)
            for seed, name in enumerate(_WINDOW_HASH_COLUMNS)
        )
        return when(
            (F.size(window) == size) & exists(window, lambda line: line.rlike(r"\S")),
            struct(*hash_columns),
        )

    windows = let(
        lines,
        lambda doc_lines: transform(
            doc_lines, lambda _, i: let(F.slice(doc_lines, i + 1, size), hash_window)
        ),
    )
    exploded = docs.select(*DOCUMENT_KEY, posexplode(windows).alias("line", "window"))
    return stage_and_free_shuffles(
        exploded.where(isnotnull("window")).select(*DOCUMENT_KEY, "line", "window.*")
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    windows = with_salt(windows, *DOCUMENT_KEY)
    position = struct(*DOCUMENT_KEY, "line")
    groups = windows.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.min(position).alias("first"), count("*").alias("n"), collect_salts()
    )
    return join_salted(windows, groups.where("n > 1"), _WINDOW_HASH_COLUMNS).where(
        position > col("first")
    )


def _merge_window_ranges(window_starts: Column, size: int) -> Column:
    """Merge overlapping or adjacent windows into line ranges."""

    def merge(starts: Column) -> Column:
        def has_gap(low: Column, high: Column) -> Column:
            return coalesce(high - low > size, lit(True))

        first_starts = F.filter(
            starts, lambda start, i: has_gap(get(starts, i - 1), start)
        )
        last_starts = F.filter(
            starts, lambda start, i: has_gap(start, get(starts, i + 1))
        )
        return zip_with(
            first_starts,
            last_starts,
            lambda first, last: struct(
                first.alias("start"), (last + size).alias("end")
            ),
        )

    return let(sort_array(window_starts), merge)


def _remove_line_ranges(lines: Column, ranges: Column) -> Column:
    """Drop the lines in ``ranges`` and join the remaining lines into a string."""

    def get_remaining_lines(doc_lines: Column) -> Column:
        starts = array_prepend(ranges["end"], 0)
        ends = array_append(ranges["start"], F.size(doc_lines))
        return flatten(
            zip_with(
                starts,
                ends,
                lambda start, end: F.slice(doc_lines, start + 1, end - start),
            )
        )

    return array_join(let(lines, get_remaining_lines), "\n")
