"""Rule-based quality filtering: per-document text metrics and per-host boilerplate line removal.

Uses only built-in Spark functions. Metrics are computed within each row, and lines are shuffled as hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from weirhouse.llm.columns import (
    WORD_PATTERN,
    bind_once,
    empty_if_null,
    with_fields,
    with_lookup,
    split_on_whitespace,
)
from weirhouse.operators.joins import skew_join
from weirhouse.plans.lineage import checkpoint_to_parquet
from weirhouse.session import configure

SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the base quality checks, boilerplate detection and minimum remaining content.

    A line is removed if it occurs in more than `line_documents` of its host's documents, regardless of host size. A
    positive `line_share` exempts lines that occur in at most that fraction of them, unless they occur in more than
    `line_ceiling` documents. A document is marked `depleted` if less than `min_share_left` of its characters remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_documents: int = 4
    line_share: float = 0.0
    min_share_left: float = 0.3
    line_ceiling: int = 10


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", *(words[start + offset] for offset in range(3)))
        return struct(trigram.alias("text"), start.alias("start"))

    def find_duplicates(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(sorted_trigrams, index + offset)["text"] for offset in (-1, 1)
            )
            return (entry["text"] == prev_text) | (entry["text"] == next_text)

        return F.filter(sorted_trigrams, is_duplicate)

    duplicates = bind_once(
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
        find_duplicates,
    )
    covered_indices = flatten(
        transform(
            duplicates, lambda entry: sequence(entry["start"], entry["start"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(covered_indices))).otherwise(0)


def _split_lines(text: Column) -> Column:
    return split(empty_if_null(text), "\n")


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(empty_if_null(text), lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    non_blank_lines = F.filter(
        _split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        split_on_whitespace(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _hash_line(line: Column) -> Column:
    """Return a line's length and a hash that ignores case, spacing and numeric values, or null for a blank line."""
    collapsed = trim(regexp_replace(lower(line), r"\s{2,}|[\x09-\x0D]", " "))
    normalised = regexp_replace(collapsed, "[0-9]+", "0")
    return when(
        line.rlike(WORD_PATTERN),
        struct(xxhash64(normalised).alias("hash"), length(line).alias("chars")),
    )


def _document_key(text: Column, host: Column) -> Column:
    return struct(
        xxhash64(host.cast("string")).alias("host"),
        xxhash64(empty_if_null(text)).alias("text"),
    )


def _find_boilerplate(
    documents: DataFrame, text: Column, host: Column, limits: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line indices (`places`) and character fraction (`share`) per affected document key."""
    hashed_df = documents.select(
        _document_key(text, host), transform(_split_lines(text), _hash_line)
    ).toDF("key", "lines")
    deduped_df = checkpoint_to_parquet(hashed_df.dropDuplicates(["key"]))
    host_counts = deduped_df.groupBy("key.host").agg(count("*").alias("host_documents"))
    occurrences = deduped_df.select(
        "key.host", explode(array_distinct("lines.hash")).alias("hash")
    ).dropna()
    base_threshold = min(limits.line_documents, limits.line_ceiling)
    document_frequencies = (
        occurrences.groupBy("host", "hash").count().where(col("count") > base_threshold)
    )
    host_threshold = least(
        limits.line_share * col("host_documents"), lit(limits.line_ceiling)
    )
    frequent_lines = skew_join(document_frequencies, host_counts, ["host"]).where(
        col("count") > host_threshold
    )

    total_chars = aggregate(
        "lines",
        lit(0).cast("long"),
        lambda acc, line: acc + coalesce(line["chars"], lit(0)),
    )
    with_totals_df = deduped_df.select("key", "lines", total_chars.alias("chars"))
    lines = with_totals_df.select(
        "key", "chars", posexplode("lines").alias("place", "line")
    )
    keyed_lines = lines.withColumns({"host": col("key.host"), "hash": col("line.hash")})
    boilerplate_lines = keyed_lines.join(
        checkpoint_to_parquet(frequent_lines.select("host", "hash")),
        ["host", "hash"],
        "left_semi",
    )
    char_fraction = F.sum("line.chars") / F.max("chars")
    return boilerplate_lines.groupBy("key").agg(
        collect_list("place").alias("places"), char_fraction.alias("share")
    )


def _remove_lines(text: Column, indices: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), indices),
            lambda index: lines[index],
        )

    return when(indices.isNull(), text).otherwise(
        array_join(bind_once(_split_lines(text), filter_lines), "\n")
    )


def apply_quality_rules(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute text metrics, remove per-host boilerplate and flag the documents to keep. Adds these columns:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`: metrics of the full original text;
    - `base_failed`: the text has too few words, or too many words in repeated trigrams;
    - `clean_text`, `n_removed_lines` and `depleted`: the results of boilerplate removal;
    - `kept`: neither `base_failed` nor `depleted` is true.

    Exact duplicates within a host count as one document, so duplication alone does not make a text boilerplate.
    Rows with a null host are grouped as one host. Blank lines are always kept. A null text has all-zero metrics,
    fails and stays null. Texts are shuffled at most once, and only if `clean_text` or the text itself is used.
    """
    configure(documents.sparkSession)
    text_col, host_col = col(text), col(host)
    too_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < limits.min_words) | too_repetitive

    def build_result_columns(boilerplate: Column) -> dict[str, Column]:
        depleted = coalesce(
            1 - boilerplate["share"] < limits.min_share_left, lit(False)
        )
        return {
            "base_failed": base_failed,
            "clean_text": _remove_lines(text_col, boilerplate["places"]),
            "n_removed_lines": coalesce(array_size(boilerplate["places"]), lit(0)).cast(
                "long"
            ),
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }

    metrics_df = with_fields(documents, _compute_text_metrics(text_col))
    return with_lookup(
        metrics_df,
        _document_key(text_col, host_col),
        _find_boilerplate(documents, text_col, host_col, limits),
        build_result_columns,
    )
