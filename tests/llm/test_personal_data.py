"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

from gridops.llm.personal_data import (
    redact_personal_data,
    learn_trusted_patterns,
    with_personal_data,
)
from gridops.llm.queries import personal_data_spans
from tests.llm.corpus import (
    frame,
    make_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_row(doc):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, doc["text"] or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = {
        f"n_{kind}": serialized_spans.count(f"{kind}:") for kind in REFERENCE_RULES
    }
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    return {
        "doc_id": doc["doc_id"],
        **counts,
        "base_sha256": digest,
        "spans": serialized_spans,
    }


def detect_spans(spark, texts, **options):
    rows = collect_rows(
        with_personal_data(
            with_conflicting_columns(frame(spark, make_documents(texts)), "spans"),
            **options,
        )
    )
    learned_spans = (
        (row["text"], span)
        for row in rows
        for span in row["spans"]
        if span["found_by"] == "learning"
    )
    return {
        (span["kind"], text[span["start"] : span["end"]])
        for text, span in learned_spans
    }


def assert_spans_match_reference(spark, data_dir):
    """Assert that the spans match the reference regex rules, assuming no context patterns are learned from the data."""
    assert_same_rows(
        personal_data_spans(spark, data_dir),
        list(map(expected_row, read_rows(data_dir))),
    )


def reference_bootstrap(mentions, iterations=4):
    """Return the learned PII kind for each (before, value, shape, after) mention, or None for seeds and unmatched mentions."""

    def get_context_patterns(before, value, shape, after):
        return {
            pattern
            for n in (1, 2, 3)
            for pattern in (
                (*before.split()[-n:], (shape,)),
                ((shape,), *after.split()[:n]),
            )
        }

    def wilson_lower_bound(hits, trials, z=1.96):
        hit_rate = hits / trials
        margin = z * math.sqrt(
            hit_rate * (1 - hit_rate) / trials + z**2 / 4 / trials**2
        )
        return (hit_rate + z**2 / 2 / trials - margin) / (1 + z**2 / trials)

    values_by_pattern, seeds = defaultdict(set), {}
    for mention in mentions:
        for pattern in get_context_patterns(*mention):
            values_by_pattern[pattern].add(value := mention[1])
        for kind, (pattern, is_valid) in reversed(REFERENCE_RULES.items()):
            if re.fullmatch(pattern, value) and is_valid(value):
                seeds[value] = (1.0, kind)
    known_values = seeds
    for _ in range(iterations):
        trusted_patterns = defaultdict(list)
        for pattern, values in values_by_pattern.items():
            for kind in REFERENCE_RULES:
                hits = sum(
                    known_values[value][0]
                    for value in values & known_values.keys()
                    if known_values[value][1] == kind
                )
                if (confidence := wilson_lower_bound(hits, len(values))) >= 0.5:
                    trusted_patterns[pattern].append((confidence, kind))
        known_values = dict(seeds)
        for pattern, predictions in trusted_patterns.items():
            known_values |= {
                value: max(*predictions, known_values.get(value, (0,)))
                for value in values_by_pattern[pattern]
            }
    predictions = (
        [
            prediction
            for pattern in get_context_patterns(*mention)
            for prediction in trusted_patterns[pattern]
        ]
        for mention in mentions
    )
    return [
        max(candidates)[1] if candidates and mention[1] not in seeds else None
        for mention, candidates in zip(mentions, predictions)
    ]


def test_rules_match_reference_regexes(spark, corpus):
    assert_spans_match_reference(spark, corpus)


def test_learns_no_patterns_from_random_contexts(spark, sample_data):
    assert learn_trusted_patterns(
        spark.read.parquet(f"{sample_data}/documents.parquet")
    ).isEmpty()


def test_rules_match_reference_regexes_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        *"a@.- +(_😀\n",
        "x@y.example",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 (202) 555-0100",
    ]
    docs = make_documents(
        ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    )
    assert_spans_match_reference(spark, write_tables(tmp_path, documents=docs))


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é 10.0.0.1 " * 5000,
    ]
    redacted = [
        row["text"]
        for row in collect_rows(
            redact_personal_data(frame(spark, make_documents(texts))).orderBy("doc_id")
        )
    ]
    assert redacted == [*texts[:3], "[EMAIL]", "é [IP] " * 5000]


def test_confidence_propagates_from_seeds_to_new_patterns_across_iterations(spark):
    local_numbers = [f"555-01{number:02}" for number in range(30)]
    texts = [
        f"{generate_text(n, 5)} ring +44 20 7946 0{n:03} {generate_text(n + 1000, 5)}"
        for n in range(300)
    ]
    texts += [
        f"{verb} {number}" for number in local_numbers for verb in ("ring", "dial")
    ]
    texts += ["Dial 555-0199.", "We shipped order 555-0777 in 2024.", "ring twice"]
    first_iteration_spans = {("phone", number) for number in local_numbers}
    assert detect_spans(spark, texts, iterations=1) == first_iteration_spans
    assert detect_spans(spark, texts) == first_iteration_spans | {("phone", "555-0199")}


def test_spans_match_reference_bootstrap_with_recurring_contexts(spark, tmp_path):
    rng = random.Random(7)
    value_generators = {
        "email": lambda: (f"user{rng.randrange(500)}@example.org", "address"),
        "spelled": lambda: (f"u{rng.randrange(9)} [at] example [dot] org", "address"),
        "phone": lambda: (f"+44 20 7946 0{rng.randrange(999):03}", "number"),
        "local": lambda: (f"555-01{rng.randrange(30):02}", "number"),
        "unheard": lambda: (f"555-02{rng.randrange(3):02}", "number"),
        "order": lambda: (str(rng.randrange(10**7, 10**8)), "number"),
        "date": lambda: (f"2024-06-{rng.randrange(10, 30)}", "date"),
        "code": lambda: (f"COVID-{rng.randrange(30)}", "code"),
    }
    weights_by_context = {
        "please write to": {"email": 20, "spelled": 2, "code": 2, "date": 2},
        "or ring": {"phone": 20, "local": 4, "date": 1},
        "just ring": {"phone": 20, "local": 4},
        "then dial": {"local": 20, "unheard": 1},
        "we shipped": {"order": 9, "phone": 1, "local": 1},
    }
    mentions = [
        (
            before,
            *value_generators[rng.choices(list(weights), weights.values())[0]](),
            generate_text(rng.random(), 4),
        )
        for before, weights in weights_by_context.items()
        for _ in range(200)
    ]
    docs = make_documents(
        [f"{before} {value} {after}" for before, value, _, after in mentions]
    )
    expected = list(map(expected_row, docs))
    learned_kinds = reference_bootstrap(mentions)
    for row, (before, value, *_), kind in zip(expected, mentions, learned_kinds):
        row["spans"] = (
            f"{kind}:{len(before) + 1}:{len(before) + 1 + len(value)}"
            if kind
            else row["spans"]
        )
    assert learned_kinds != reference_bootstrap(mentions, iterations=1)
    assert {
        shape for (_, _, shape, _), kind in zip(mentions, learned_kinds) if kind
    } == {"address", "number"}
    assert_same_rows(
        personal_data_spans(spark, write_tables(tmp_path, documents=docs)), expected
    )


def test_custom_seeds_match_any_shape_and_last_kind_wins_on_conflict(spark):
    seed_rows = [
        ("name", "Jo"),
        ("name", "Ana María O'Neil"),
        ("pin", "42"),
        ("room", "42"),
        ("handle", "#a_b"),
    ]
    expected_by_text = {
        "😀 Jo's friend (Ana María O'Neil), not Joanna": "😀 [NAME]'s friend ([NAME]), not Joanna",
        "in 42 or 420, as #a_b": "in [ROOM] or 420, as [HANDLE]",
        "Jo": "[NAME]",
        None: None,
    }
    seeds_df = spark.createDataFrame(
        [*seed_rows, ("name", ""), ("name", None)], "kind string, value string"
    )
    redacted = collect_rows(
        redact_personal_data(
            frame(spark, make_documents(list(expected_by_text))), seeds=seeds_df
        ).orderBy("doc_id")
    )
    assert [row["text"] for row in redacted] == list(expected_by_text.values())


def test_long_context_words_are_not_truncated(spark):
    trusted_context, other_context = (
        "x" * 300 + middle_char + "y" * 300 for middle_char in "ab"
    )
    texts = [f"{trusted_context} +44 20 7946 0{number:03}" for number in range(30)]
    assert detect_spans(
        spark, [*texts, f"{trusted_context} 555-0100", f"{other_context} 555-0101"]
    ) == {("phone", "555-0100")}


def test_learns_no_patterns_from_duplicates_of_one_seed(spark):
    texts = [f"{generate_text(n % 20, 3)} ring +44 20 7946 0000" for n in range(60)]
    assert learn_trusted_patterns(
        frame(spark, make_documents([*texts, "ring 555-0100"]))
    ).isEmpty()


def test_detects_custom_seed_kinds_and_obfuscated_emails(spark):
    badges = [f"EMP-{number:04}" for number in range(12)]
    texts = [f"badge {badge}" for badge in badges] + [
        f"write to user{n}@example.org" for n in range(12)
    ]
    seeds_df = spark.createDataFrame(
        [("badge", badge) for badge in badges[1:]], "kind string, value string"
    )
    actual = detect_spans(
        spark, [*texts, "write to jo [at] example [dot] org today"], seeds=seeds_df
    )
    assert actual == {
        ("email", "jo [at] example [dot] org"),
        *(("badge", badge) for badge in badges),
    }


def test_redaction_modifies_only_detected_spans(spark):
    expected_by_text = {
        "😀 jo@example.org\ufeff, 10.0.0.1": "😀 [EMAIL]\ufeff, [IP]",
        "root@10.0.0.1 or +4 111 1111 1111 14": "[EMAIL] or [PHONE]",
        "4111111111111112 and 1.2.3.256": "4111111111111112 and 1.2.3.256",
        "+1 (202) 555-0100 4111111111111111 10.0.0.1": "[PHONE] [CARD] [IP]",
        "": "",
        None: None,
    }
    docs = with_conflicting_columns(
        frame(spark, make_documents(list(expected_by_text)) * 2), "spans"
    )
    assert_same_rows(
        redact_personal_data(docs),
        [row | {"text": expected_by_text[row["text"]]} for row in collect_rows(docs)],
    )
