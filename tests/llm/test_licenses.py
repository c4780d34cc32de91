"""Tests for license scanning: base phrases, all detection rules and overlap resolution."""

from __future__ import annotations

import random
import re
from re import _parser as regex_parser

from gaugelake.llm import queries
from gaugelake.llm.screening.license_rules import RULES, Priority, Rule
from gaugelake.llm.screening.licenses import BASE_PHRASES, scan_licenses
from tests.llm.brute_force import find_license_phrases
from tests.llm.corpora import collect_sorted_by_id, documents, create_text_df


def generate_matching_text(pattern, rng):
    """Generate a random string that matches a parsed regular expression."""
    generators = {
        "LITERAL": chr,
        "NOT_LITERAL": lambda _: "x",
        "ANY": lambda _: " ",
        "RANGE": lambda bounds: chr(rng.randint(*bounds)),
        "IN": lambda choices: generate_matching_text([rng.choice(choices)], rng),
        "BRANCH": lambda node: generate_matching_text(rng.choice(node[1]), rng),
        "SUBPATTERN": lambda node: generate_matching_text(node[-1], rng),
        "MAX_REPEAT": lambda node: generate_matching_text(node[2], rng)
        * min(rng.randint(*node[:2]), 2),
    }
    return "".join(generators[str(opcode)](node) for opcode, node in pattern)


def detections_by_brute_force(text, rules):
    """Match every rule at every word without prefiltering, then resolve overlaps pairwise."""
    padded = f" {text} "
    hits = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f" (?=({rule.pattern}) )", padded):
            start = padded.count(" ", 0, match.start())
            hits.append(
                (start, -(start + len(match[1].split())), -rule.priority, rule_index)
            )
    maximal = [
        hit
        for hit in hits
        if not any(other < hit and other[1] <= hit[1] for other in hits)
    ]
    return [
        (start, -end, rules[rule_index].label)
        for start, end, rank, rule_index in sorted(maximal)
        if -rank != Priority.DENIAL
        and not any(
            other[2] < rank and other[0] < -end and start < -other[1]
            for other in maximal
        )
    ]


def detections(spark, texts, rules=RULES):
    result = collect_sorted_by_id(
        scan_licenses(documents(spark, texts), rules), "detections"
    )
    return [
        [(hit["start"], hit["end"], hit["label"]) for hit in hits] for hits in result
    ]


def test_base_phrases_match_brute_force(spark, odd):
    columns = (
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    result = collect_sorted_by_id(queries.license_labels(spark, odd.folder), *columns)
    for text, (*counts, base_labels, labels, score) in zip(
        odd.column("text"), result, strict=True
    ):
        n_words, matches = find_license_phrases(text, BASE_PHRASES)
        starts = [start for start, _ in matches]
        expected_labels = {label for _, label in matches}
        first = min(starts, default=None)
        last = max(starts, default=None)
        assert counts == [n_words, len(matches), first, last]
        assert base_labels == ",".join(sorted(expected_labels))
        assert expected_labels <= set(labels.split(",")) and (score > 0) == bool(labels)


def test_every_rule_match_contains_a_prefilter_keyword():
    rng = random.Random(1)
    assert len(RULES) > 200
    for rule in RULES:
        for _ in range(60):
            text = generate_matching_text(regex_parser.parse(rule.pattern), rng)
            assert re.fullmatch(r"[0-9a-z\x80-￿]+( [0-9a-z\x80-￿]+)*", text), rule
            assert set(text.split()) & set(rule.keywords), (rule, text)


def test_detections_match_brute_force_for_all_rules(spark):
    rng = random.Random(2)
    examples = [
        generate_matching_text(regex_parser.parse(rule.pattern), rng) for rule in RULES
    ]
    texts = [" ".join([example, *rng.sample(examples, 2)]) for example in examples]
    assert detections(spark, texts) == [
        detections_by_brute_force(text, RULES) for text in texts
    ]


def test_common_notices_get_their_most_specific_label(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
        "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
            "cc-by-nc-sa",
            "proprietary",
        ],
        "https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
        "TOUS DROITS RÉSERVÉS": ["proprietary"],
        "This is not licensed under the MIT License.": [],
        "Sie kam mit dem Zug, an Apache helicopter passed, cc by mail.": [],
    }
    result = detections(spark, notices)
    assert [[label for *_, label in hits] for hits in result] == list(notices.values())


def test_overlaps_are_resolved_by_containment_then_priority(spark):
    rules = [
        Rule("long", ("a",), "a b c", Priority.MENTION),
        Rule("inner", ("b",), "b", Priority.TAG),
        Rule("strong", ("d",), "c d", Priority.NAME),
        Rule("twin", ("d",), "c d", Priority.NAME),
        Rule("peer", ("e",), "d e", Priority.NAME),
        Rule("gated", ("absent",), "x", Priority.TAG),
    ]
    assert detections(spark, ["a b c", "x b", "a b c d", "c d e"], rules) == [
        [(0, 3, "long")],
        [(1, 2, "inner")],
        [(2, 4, "strong")],
        [(0, 2, "strong"), (1, 3, "peer")],
    ]


def test_keeps_all_detections_for_repeated_notices_and_duplicate_rows(spark):
    rows = [
        (1, "MIT License " * 20_000),
        (None, "GPL, MIT license"),
        (None, "GPL, MIT license"),
    ]
    result = collect_sorted_by_id(
        scan_licenses(create_text_df(spark, rows)), "phrases", "detections"
    )
    assert [tuple(map(len, row)) for row in result] == [
        (20_000, 20_000),
        (1, 2),
        (1, 2),
    ]
