"""Document fingerprints as invertible Bloom lookup tables (IBLTs) of paragraph digests.

Each digest is inserted into three cells, each storing a count, the XOR of its digests and the XOR
of their checksums. Subtracting two sketches cancels the paragraphs common to both versions. A pure
cell (one with a single digest) can be decoded, and removing its digest makes other cells pure
(Eppstein, Goodrich, Uyeda and Varghese, "What's the difference?", SIGCOMM 2011). If this peeling
stalls, both sketches are rebuilt at four times the width.

Everything runs as per-row Spark array expressions, so there is no shuffle. Only non-empty cells are
stored, and they are merged by sorting, so n paragraphs cost about O(n log n) at any width.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_WIDTH = 16
PARAGRAPH_BREAK = "\n"

_CELLS_PER_DIGEST = 3
_GROWTH_FACTOR = 4
_MAX_RETRIES = 16
_MAX_PEELING_ROUNDS = 24


def fingerprint(
    text: Column, width: int = SKETCH_WIDTH, paragraph_break: str = PARAGRAPH_BREAK
) -> Column:
    """Build a text's sketch: a sparse table of ``3 * width`` ``cells`` plus its ``digests``.

    The text is split into paragraphs on the ``paragraph_break`` pattern. Order, duplicates and
    surrounding whitespace are ignored. Null, empty or blank text has no paragraphs.
    """
    digests = F.array_distinct(
        F.transform(_split_paragraphs(text, paragraph_break), _digest)
    )
    width_col = F.lit(width).cast("bigint")
    return _let(
        digests,
        lambda unique_digests: F.struct(
            width_col.alias("width"),
            _merge_cells(_entries(unique_digests, 1, width_col)).alias("cells"),
            unique_digests.alias("digests"),
        ),
    )


def serialize_sketch(sketch: Column) -> Column:
    """Serialize a sketch's width and non-empty cells to a string of length O(width)."""

    def serialize_cell(cell: Column) -> Column:
        parts = (
            cell["index"],
            cell["count"],
            F.hex(cell["digest"]),
            F.hex(cell["check"]),
        )
        return F.concat_ws(":", *parts)

    return F.concat_ws(
        " ", sketch["width"], F.transform(sketch["cells"], serialize_cell)
    )


def diff_sketches(old: Column, new: Column) -> Column:
    """Compute the set difference between two sketch columns of the same width.

    Returns a struct of the ``removed`` and ``added`` digests, the ``width`` at which peeling
    succeeded, and ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def retry(attempt: Column, _: Column) -> Column:
        width = attempt["width"] * _GROWTH_FACTOR
        entries = F.concat(
            _entries(old["digests"], -1, width), _entries(new["digests"], 1, width)
        )
        return F.when(F.size(attempt["cells"]) == 0, attempt).otherwise(
            _peel(entries, width)
        )

    def summarize(attempt: Column) -> Column:
        union_size = F.size(old["digests"]) + F.size(attempt["added"])
        intersection_size = F.size(old["digests"]) - F.size(attempt["removed"])
        result = F.struct(
            F.sort_array(attempt["removed"]).alias("removed"),
            F.sort_array(attempt["added"]).alias("added"),
            attempt["width"].alias("width"),
            F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)).alias(
                "likeness"
            ),
        )
        decode_error = F.raise_error(
            "The paragraph sketches could not be peeled at any width."
        )
        return F.when(F.size(attempt["cells"]) == 0, result).otherwise(decode_error)

    negated_cells = F.transform(
        old["cells"],
        lambda cell: _make_cell(
            cell["index"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    first_attempt = _peel(F.concat(new["cells"], negated_cells), old["width"])
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_RETRIES)), first_attempt, retry, summarize
    )


def compare_versions(
    versions: DataFrame,
    old_col: str = "text",
    new_col: str = "new_text",
    width: int = SKETCH_WIDTH,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Diff the text columns ``old_col`` and ``new_col`` of each row using their sketches.

    Returns ``doc_id``, both serialized sketches, the fields from ``diff_sketches``, and the removed
    and added paragraphs. Null text is treated as empty, and long text is not truncated. Each input
    row produces one output row regardless of its id. Other columns are ignored.
    """
    sketches_df = versions.select(
        "doc_id",
        F.col(old_col).alias("old_text"),
        F.col(new_col).alias("new_text"),
        fingerprint(F.col(old_col), width, paragraph_break).alias("old"),
        fingerprint(F.col(new_col), width, paragraph_break).alias("new"),
    ).withColumn("change", diff_sketches(F.col("old"), F.col("new")))

    def resolve_paragraphs(digests_col: str, text_col: str) -> Column:
        return _lookup_paragraphs(
            _split_paragraphs(F.col(text_col), paragraph_break), F.col(digests_col)
        )

    return sketches_df.select(
        "doc_id",
        serialize_sketch(F.col("old")).alias("old_fingerprint"),
        serialize_sketch(F.col("new")).alias("new_fingerprint"),
        "change.*",
        resolve_paragraphs("change.removed", "old_text").alias("removed_paragraphs"),
        resolve_paragraphs("change.added", "new_text").alias("added_paragraphs"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def _split_paragraphs(text: Column, paragraph_break: str) -> Column:
    parts = F.split(F.coalesce(text, F.lit("")), paragraph_break)
    trimmed = F.transform(parts, lambda part: F.trim(part, F.lit(" \t\r\n")))
    return F.array_remove(trimmed, "")


def _digest(paragraph: Column) -> Column:
    return F.xxhash64(paragraph)


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _lookup_paragraphs(paragraphs: Column, digests: Column) -> Column:
    """Look up each digest's paragraph. An empty-text marker sorts directly before its match."""

    def make_entry(key: Column, text: Column) -> Column:
        return F.struct(key.alias("key"), text.alias("text"))

    def select_matches(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries, lambda _, i: F.get(sorted_entries, i - 1)["text"] == ""
        )["text"]

    markers = F.transform(digests, lambda digest: make_entry(digest, F.lit("")))
    keyed_paragraphs = F.transform(
        paragraphs, lambda text: make_entry(_digest(text), text)
    )
    return _let(F.sort_array(F.concat(markers, keyed_paragraphs)), select_matches)


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return F.struct(
        index.alias("index"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _entries(digests: Column, sign: int, width: Column) -> Column:
    """Build the cell updates that insert (1) or delete (-1) each digest, one per subtable."""

    def make_entry(digest: Column, subtable: int) -> Column:
        index = subtable * width + F.pmod(F.xxhash64(digest, width + subtable), width)
        return _make_cell(index, F.lit(sign), digest, _checksum(digest))

    subtables = range(_CELLS_PER_DIGEST)
    return F.flatten(
        F.transform(digests, lambda x: F.array(*[make_entry(x, i) for i in subtables]))
    )


def _merge_cells(entries: Column) -> Column:
    """Aggregate entries by cell index and drop the cells that cancel out."""

    def add(acc: Column, entry: Column) -> Column:
        return _make_cell(
            acc["index"],
            acc["count"] + entry["count"],
            acc["digest"].bitwiseXOR(entry["digest"]),
            acc["check"].bitwiseXOR(entry["check"]),
        )

    def sum_runs(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, i: Column) -> Column:
            return F.when(
                ~entry["index"].eqNullSafe(F.get(sorted_entries, i + 1)["index"]), i
            )

        def sum_run(ends: Column, end: Column, run_index: Column) -> Column:
            prev_end = F.coalesce(F.get(ends, run_index - 1), F.lit(-1))
            return F.aggregate(
                F.slice(sorted_entries, prev_end + 2, end - prev_end - 1),
                sorted_entries[end],
                add,
            )

        return _let(
            F.filter(
                F.transform(sorted_entries, mark_run_end), lambda end: end.isNotNull()
            ),
            lambda ends: F.transform(
                ends, lambda end, run_index: sum_run(ends, end, run_index)
            ),
        )

    cells = _let(F.sort_array(entries), sum_runs)
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["check"] != 0))


def _peel(entries: Column, width: Column) -> Column:
    """Decode a sketch by iteratively peeling pure cells. ``cells`` is empty on success."""

    def make_state(
        cells: Column, removed: Column, added: Column, active: Column
    ) -> Column:
        fields = {"cells": cells, "removed": removed, "added": added, "active": active}
        return F.struct(
            width.alias("width"), *[value.alias(name) for name, value in fields.items()]
        )

    def find_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["check"] == _checksum(cell["digest"])),
        )
        return F.array_distinct(pure_cells["digest"])

    def peel_digests(state: Column, removed: Column, added: Column) -> Column:
        updated_entries = F.concat(
            state["cells"], _entries(removed, 1, width), _entries(added, -1, width)
        )
        active = F.size(removed) + F.size(added) > 0
        cells = F.when(active, _merge_cells(updated_entries)).otherwise(state["cells"])
        decoded = F.concat(state["removed"], removed), F.concat(state["added"], added)
        return make_state(cells, *decoded, active)

    def peel_round(state: Column, _: Column) -> Column:
        pure_digests = F.array(
            find_pure_digests(state["cells"], -1), find_pure_digests(state["cells"], 1)
        )
        next_state = _let(
            pure_digests, lambda by_sign: peel_digests(state, by_sign[0], by_sign[1])
        )
        return F.when(state["active"], next_state).otherwise(state)

    empty_array = F.array().cast("array<bigint>")
    initial_state = make_state(
        _merge_cells(entries), empty_array, empty_array, F.lit(True)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELING_ROUNDS)), initial_state, peel_round
    )
