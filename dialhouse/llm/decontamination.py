"""Detect benchmark contamination in documents, including copies with altered numbers, names or units."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from dialhouse.llm.documents import join_on_unique_key, row_key, filter_by_row_keys
from dialhouse.operators.lookup import bitmap_filter, fits_broadcast, lookup_join
from dialhouse.sources.scratch import materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet
    ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton
    tons ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours
    day days week weeks month months year years mph kph $ € £ ¥ dollar dollars euro euros cent cents
    % percent ° degree degrees""".split()

# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_OPENERS = """
    after all an and are as at before but by calculate can compute determine did do does during each every
    find for from given he her his how if in is it its let of on she so solve suppose that the their then
    there these they this to was we what when where which while who why with you""".split()

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,4}|[$€£¥%°]"
_IS_PLACEHOLDER_SQL = f"IN ('{NUMBER}', '{NAME}', '{UNIT}')"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Templates are compared in sliding windows (n-grams) of `window` tokens; a shorter item is a single
    window. Items with fewer than `min_item_tokens` tokens are too unspecific to match and are skipped.
    Every window can match literally, ignoring case. A window with at least `min_literals` non-placeholder
    tokens is "flexible": it also matches when the placeholder values differ.

    Matching windows must cover `min_matched_tokens` tokens, the whole item, or every token in the item's
    flexible windows. Substituted values only count if at least `min_consistency` of the placeholder slots
    map one-to-one: values repeated in the item are repeated in the document, and distinct ones stay distinct.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_literals: int = 3
    min_matched_tokens: int = 13
    min_consistency: float = 0.8


def tokenize(text: Column) -> Column:
    """Split text into words, numbers and unit symbols, preserving case and dropping punctuation."""
    return regexp_extract_all(
        coalesce(text.cast("string"), lit("")), lit(_TOKEN_PATTERN), 0
    )


def build_template(tokens: Column) -> Column:
    """Lowercase the tokens and replace numbers, units and capitalised names with typed placeholders."""

    def normalize_token(token: Column, lower_token: Column) -> Column:
        is_capitalised = (token != lower_token) & (token != upper(token))
        return (
            when(
                ((token >= "0") & (token < ":")) | lower_token.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(lower_token.isin(UNIT_WORDS), UNIT)
            .when(is_capitalised & ~lower_token.isin(SENTENCE_OPENERS), NAME)
            .otherwise(lower_token)
        )

    return zip_with(tokens, _lowercase_tokens(tokens), normalize_token)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each benchmark item (item_id, text) found in it.

    The output columns are row_key, doc_id, item_id, matched_tokens, coverage (fraction of the item matched),
    changed_slots (0 for a literal copy) and first_token (0-based position in the document).

    Every window is hashed both as a template and as lowercase tokens, then joined to the benchmark's
    hashes. The benchmark side is broadcast if it is small enough; otherwise a bitmap filter drops most
    windows before the shuffle. Only candidate documents are tokenized again to compare placeholder values.

    Null and empty texts never match on either side, and long texts are not truncated. Duplicate rows count
    once, null ids are reported as null, empty input returns no rows, and extra columns are ignored.
    """
    items = materialize(_prepare_benchmark_items(benchmark, config), "benchmark-items")
    texts = docs.select(row_key(), "doc_id", "text")
    alignments = materialize(_find_alignments(texts, items), "alignments")
    doc_tokens_sql = "transform(sequence(0, hit.reach - 1), at -> get(tokens, at + hit.shift)) AS found"
    excerpts_sql = f"transform(alignments, hit -> struct(hit.item_key, hit.shift, hit.starts, {doc_tokens_sql}))"
    candidates = (
        join_on_unique_key(texts, alignments, "row_key")
        .select(
            "row_key",
            "doc_id",
            "alignments",
            _lowercase_tokens(tokenize(col("text"))).alias("tokens"),
        )
        .selectExpr(
            "row_key",
            "doc_id",
            f"inline({excerpts_sql}) AS (item_key, shift, starts, found)",
        )
    )
    item_keys = alignments.select(inline("alignments"))
    verified = _check_placeholder_consistency(
        lookup_join(candidates, items, "item_key", keys_from=item_keys), config
    )
    variant_stats = verified.groupBy(
        "row_key", "doc_id", "item_id", "item_key", "needed", "item_tokens"
    ).agg(
        expr("size(array_distinct(flatten(collect_set(covered)))) AS matched_tokens"),
        expr(
            "size(array_distinct(flatten(collect_set(flexibly_covered)))) AS flexible_tokens"
        ),
        expr(
            "coalesce(min(changed_slots) FILTER (WHERE size(flexibly_covered) > 0), 0) AS changed_slots"
        ),
        expr("min(shift + array_min(covered)) AS first_token"),
    )
    match_sql = "struct(matched_tokens, matched_tokens / item_tokens AS coverage, changed_slots, first_token)"
    meets_min_tokens = (
        f"matched_tokens >= least({config.min_matched_tokens}, item_tokens)"
    )
    meets_min_flexible = "needed > 0 AND flexible_tokens >= needed"
    by_item = variant_stats.filter(
        f"{meets_min_tokens} OR ({meets_min_flexible})"
    ).groupBy("row_key", "doc_id", "item_id")
    return by_item.agg(expr(f"max({match_sql}) AS best")).select(
        "row_key", "doc_id", "item_id", "best.*"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the best `find_contamination` match for each row.

    The best match has the most matched tokens, with ties broken by smallest item_id. The match columns
    are null for uncontaminated documents.
    """
    match_sql = "struct(item_id, matched_tokens, coverage, changed_slots, first_token)"
    flagged = (
        find_contamination(docs, benchmark, config)
        .groupBy("row_key")
        .agg(
            expr("count(*) AS n_items"),
            expr(f"min_by({match_sql}, struct(-matched_tokens, item_id)) AS best"),
        )
    )
    joined = join_on_unique_key(
        docs.select(row_key(), "doc_id"),
        materialize(flagged, "flagged"),
        "row_key",
        "left",
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` that have no `find_contamination` match, keeping all columns."""
    contaminated_keys = find_contamination(docs, benchmark, config).select("row_key")
    return filter_by_row_keys(
        docs, materialize(contaminated_keys, "contaminated"), "left_anti"
    )


def _lowercase_tokens(tokens: Column) -> Column:
    return transform(tokens, lambda token: lower(token))


def _covered_positions_sql(starts: str) -> str:
    """Build SQL for the distinct token positions covered by the windows beginning at `starts`."""
    return f"array_distinct(flatten(transform({starts}, start -> sequence(start, start + width - 1))))"


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's original and lowercase variants, with their templates and flexible window starts."""
    text = col("text").cast("string")
    variants = benchmark.select(
        "item_id", explode(array(text, lower(text))).alias("text")
    ).distinct()
    tokenized = variants.select(
        "item_id",
        xxhash64("item_id", "text").alias("item_key"),
        tokenize(col("text")).alias("tokens"),
    )
    items = tokenized.filter(size("tokens") >= config.min_item_tokens).select(
        "item_id",
        "item_key",
        _lowercase_tokens(col("tokens")).alias("expected"),
        build_template(col("tokens")).alias("template"),
        size("tokens").alias("item_tokens"),
        least(size("tokens"), lit(config.window)).alias("width"),
    )
    literal_count_sql = f"size(filter(slice(template, start + 1, width), token -> token NOT {_IS_PLACEHOLDER_SQL}))"
    flexible_starts_sql = f"filter(sequence(0, item_tokens - width), start -> {literal_count_sql} >= {config.min_literals})"
    required_tokens_sql = f"least({config.min_matched_tokens}, size({_covered_positions_sql('flexible')}))"
    return items.withColumn("flexible", expr(flexible_starts_sql)).withColumn(
        "needed", expr(required_tokens_sql)
    )


def _window_hash(tokens_col: str, start: str, width: int) -> Column:
    return xxhash64(*(get(tokens_col, col(start) + offset) for offset in range(width)))


def _find_alignments(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return the `alignments` of each matching row_key: the item, its token offset and its matching windows."""
    # Safe to collect: the number of distinct widths is bounded by the window size.
    widths = [row.width for row in items.select("width").distinct().collect()] or [1]

    def hash_item_windows(tokens_col: str, starts: str) -> DataFrame:
        hash_cases = (
            when(col("width") == width, _window_hash(tokens_col, "start", width))
            for width in widths
        )
        exploded = items.withColumn("start", explode(expr(starts)))
        return exploded.select(
            coalesce(*hash_cases).alias("hash"), "item_key", "start", "width"
        )

    literal_windows = hash_item_windows("expected", "sequence(0, item_tokens - width)")
    index = materialize(
        literal_windows.union(hash_item_windows("template", "flexible")).distinct(),
        "windows",
    )
    tokens = col("tokens")
    token_cols = ["template", "words"]
    positions = (
        docs.select("row_key", tokenize(col("text")).alias("tokens")).select(
            "row_key",
            build_template(tokens).alias("template"),
            _lowercase_tokens(tokens).alias("words"),
        )
        # Use posexplode_outer so Spark doesn't infer a non-empty filter that evaluates each template twice.
        .select(
            "row_key",
            *token_cols,
            posexplode_outer("template").alias("position", "token"),
        )
    )
    hashes = [
        _window_hash(col_name, "position", width)
        for col_name in token_cols
        for width in widths
    ]
    doc_windows = positions.select(
        "row_key", "position", explode(array(*hashes)).alias("hash")
    )
    if not fits_broadcast(index):
        doc_windows = materialize(
            bitmap_filter(doc_windows, index, ["hash"]), "likely-windows"
        )
    matched_windows = lookup_join(doc_windows, index, "hash")
    alignments = matched_windows.groupBy(
        "row_key", "item_key", expr("position - start AS shift")
    ).agg(expr("collect_set(start) AS starts"), expr("max(start + width) AS reach"))
    return alignments.groupBy("row_key").agg(
        expr("collect_list(struct(item_key, shift, starts, reach)) AS alignments")
    )


def _check_placeholder_consistency(
    candidates: DataFrame, config: MatchConfig
) -> DataFrame:
    """Add the item positions `covered` by each alignment, keeping only literal matches if it is inconsistent."""
    flexible_positions_sql = _covered_positions_sql("array_intersect(starts, flexible)")
    slots_sql = (
        f"filter({flexible_positions_sql}, at -> template[at] {_IS_PLACEHOLDER_SQL})"
    )
    substitutions_sql = f"array_distinct(transform({slots_sql}, at -> struct(expected[at] AS old, found[at] AS new)))"
    one_to_one_count_sql = (
        "least(size(array_distinct(fillings.old)), size(array_distinct(fillings.new)))"
    )
    literal_starts_sql = "filter(starts, start -> slice(found, start + 1, width) = slice(expected, start + 1, width))"
    changed_count_sql = "size(filter(fillings, filling -> filling.old <> filling.new))"
    return (
        candidates.withColumn("fillings", expr(substitutions_sql))
        .withColumn(
            "consistent",
            expr(
                f"{one_to_one_count_sql} >= {config.min_consistency} * size(fillings)"
            ),
        )
        .withColumn("starts", expr(f"IF(consistent, starts, {literal_starts_sql})"))
        .withColumns(
            {
                "covered": expr(_covered_positions_sql("starts")),
                "flexibly_covered": expr(flexible_positions_sql),
            }
        )
        .withColumn("changed_slots", expr(f"IF(consistent, {changed_count_sql}, 0)"))
        .filter("size(starts) > 0")
    )
