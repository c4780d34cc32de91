"""Rule-based license detection using only built-in Spark functions.

Each text is tokenized and intersected with the rule keywords, so a rule's regex runs only if one of
its keywords is present. Only the detections are shuffled, never the text.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_sort,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    count,
    explode,
    first,
    flatten,
    from_json,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from gaugelake.llm.common.documents import DOCUMENT_KEY, document_key
from gaugelake.llm.screening.license_rules import CONFIDENCE, RULES, Priority, Rule

# Literal phrases that are always reported, regardless of overlapping rule matches.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_FIELDS = "label: string, keywords: array<string>, pattern: string, priority: int, number: int"
_DOCUMENT_COLUMNS = [*DOCUMENT_KEY, "doc_id", "n_words"]


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched ``phrases`` and rule ``detections``.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. A phrase match
    has a ``start`` and a ``label``. A detection also has an ``end`` and a ``confidence``. It is
    dropped if it is contained in another detection or overlaps one with a higher priority.
    Identical spans are resolved by highest priority, then by rule order.

    Null or empty text has no words and no matches, and long texts are not truncated. Rows with null
    ids and duplicate rows each produce an output row. Extra columns are ignored, and empty input
    returns no rows.
    """
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    all_keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    normalized_df = docs.select(*document_key(), "doc_id", words.alias("words")).select(
        *DOCUMENT_KEY,
        "doc_id",
        size("words").cast("long").alias("n_words"),
        concat(lit(" "), concat_ws(" ", "words"), lit(" ")).alias("line"),
        array_intersect("words", _nested_literal(all_keywords, "array<string>")).alias(
            "keywords"
        ),
    )
    matches_df = normalized_df.select(
        *_DOCUMENT_COLUMNS,
        _match_phrases(phrases).alias("phrases"),
        _match_rules(rules).alias("detections"),
    )
    # Keep phrases on the first exploded row only, so counting them gives the number of input copies.
    first_row_phrases = when(coalesce("pos", lit(0)) == 0, col("phrases")).alias(
        "phrases"
    )
    exploded_df = matches_df.select("*", posexplode_outer("detections")).select(
        *_DOCUMENT_COLUMNS, "col.*", first_row_phrases
    )
    confidence = get(
        lit([CONFIDENCE[level] for level in Priority]), col("priority") - 1
    )
    is_reported = col("stays") & (col("priority") != Priority.DENIAL.value)
    detection = struct("start", "end", "label", confidence.alias("confidence"))
    return (
        _resolve_overlaps(exploded_df)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            first("phrases", ignorenulls=True).alias("phrases"),
            array_sort(collect_list(when(is_reported, detection))).alias("detections"),
            count("phrases").alias("copies"),
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_words", "phrases", "detections")
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested constant that the optimizer folds into a single literal."""
    return from_json(lit(json.dumps(value)), schema)


def _match_phrases(phrases: Mapping[str, str]) -> Column:
    phrase_records = [
        {"words": words, "label": label} for words, label in phrases.items()
    ]
    matched_phrases = F.filter(
        _nested_literal(phrase_records, "array<struct<words: string, label: string>>"),
        lambda phrase: contains("line", concat(lit(" "), phrase["words"], lit(" "))),
    )

    def find_matches(phrase: Column) -> Column:
        starts = _match_positions(concat(lit(r"\Q"), phrase["words"], lit(r"\E")))
        label = phrase["label"].alias("label")
        return transform(starts, lambda start: struct(start.alias("start"), label))

    return array_sort(flatten(transform(matched_phrases, find_matches)))


def _match_rules(rules: Sequence[Rule]) -> Column:
    rule_records = [
        rule._asdict() | {"number": index} for index, rule in enumerate(rules)
    ]
    matched_rules = F.filter(
        _nested_literal(rule_records, f"array<struct<{_RULE_FIELDS}>>"),
        lambda rule: arrays_overlap(rule["keywords"], "keywords")
        & rlike("line", _lookahead_pattern(rule["pattern"])),
    )

    def find_matches(rule: Column) -> Column:
        def build_detection(start: Column, matched_text: Column) -> Column:
            end = start + size(split(matched_text, " "))
            rule_fields = (
                rule[name].alias(name) for name in ("label", "priority", "number")
            )
            return struct(start.alias("start"), end.alias("end"), *rule_fields)

        matches = regexp_extract_all("line", _lookahead_pattern(rule["pattern"]), 1)
        return zip_with(_match_positions(rule["pattern"]), matches, build_detection)

    return when(size("keywords") > 0, flatten(transform(matched_rules, find_matches)))


def _lookahead_pattern(pattern: Column) -> Column:
    """Build a regex that consumes only the space before a whole-word match, allowing overlaps."""
    return concat(lit(" (?=("), pattern, lit(") )"))


def _match_positions(pattern: Column) -> Column:
    """Return the word indices where matches of ``pattern`` start, found by marking those words."""
    marked_words = split(
        regexp_replace("line", _lookahead_pattern(pattern), lit(" !")), " "
    )
    return array_compact(
        transform(marked_words, lambda word, i: when(word.startswith("!"), i - 1))
    )


def _resolve_overlaps(detections: DataFrame) -> DataFrame:
    """Flag the detections to keep in ``stays``, using running aggregates to avoid a self-join."""
    start = col("start")
    end = col("end")
    priority = col("priority")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_window = doc_window.orderBy(start, end.desc(), priority.desc(), "number")
    later_window = doc_window.orderBy(start.desc())
    is_outermost = col("outermost")
    is_suppressed = lit(False)
    for level in sorted(Priority)[1:]:
        is_candidate = is_outermost & (priority == level.value)
        overlaps_earlier = F.max(when(is_candidate, end)).over(earlier_window) > start
        overlaps_later = F.min(when(is_candidate, start)).over(later_window) < end
        is_suppressed |= (priority < level.value) & (
            overlaps_earlier | overlaps_later
        ).eqNullSafe(True)
    is_contained = (F.max(end).over(earlier_window) >= end).eqNullSafe(True)
    flagged_df = detections.withColumn("outermost", ~is_contained)
    return flagged_df.withColumn("stays", is_outermost & ~is_suppressed)
