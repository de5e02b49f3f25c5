"""Detect personal data (PII) by its format and surrounding context, using only DataFrame functions.

Fixed rules provide the seeds. The words before or after each candidate identifier are combined with its shape
into context patterns such as "call me on <number>". Patterns and identifiers form a bipartite graph through which
confidence is propagated iteratively: a pattern is trusted for a kind once most of the distinct identifiers it matches
are known to be of that kind, and its remaining matches then become known too (Brin, 1998; Agichtein
and Gravano, 2000). A date or code in a context typical of addresses has a different shape, so it is not flagged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.common import expand_struct, let, make_struct
from gridops.llm.batches import columns_except, text_key
from gridops.llm.identifier_rules import rule_kind, rule_spans, make_span
from gridops.llm.spans import spans_to_matches, regex_matches, replace_spans
from gridops.operators.skew import join_dimension
from gridops.session import checkpoint

# Candidate identifiers: digit groups, or words containing a digit or an at sign, including obfuscated forms like "[at]".
_OBFUSCATED_SEPARATOR_PATTERN = r"\x20?[\[(](?:at|dot)[\])]\x20?"
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9_@%+./-])(?:[+(]{0,2}[0-9]++(?:[\x20().-]{1,2}[0-9]++)++"
    rf"|(?=[\p{{L}}_%+./-]*+(?:[0-9@]|{_OBFUSCATED_SEPARATOR_PATTERN}))"
    rf"[\p{{L}}0-9_@%+]++(?:(?:[.:/-]{{1,2}}|{_OBFUSCATED_SEPARATOR_PATTERN})[\p{{L}}0-9_@%+]++)*+)"
)
# Named shapes that group similar values regardless of formatting. The first match wins.
_SHAPE_PATTERNS = {
    "address": r"@|[\[(]at[\])]",
    "date": r"^(?:[0-9]{4}[./-][0-9]{1,2}[./-][0-9]{1,2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4})(?![0-9./-])",
    "dotted": r"^[0-9]++(?:\.[0-9]++){3}\z",
    "number": r"^(?:[+\x20().-]*+[0-9]){7}[0-9\x20().-]*+\z",
}
# User-supplied seeds are matched as token sequences. A token is a whole word or any other non-whitespace character.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|\S"
_CONTEXT_WINDOW_SIZES = (1, 2, 3)
_MAX_READABLE_PATTERN_LENGTH = 200
_Z_SCORE = 1.96


def with_personal_data(
    docs: DataFrame,
    *,
    seeds: DataFrame | None = None,
    iterations: int = 4,
    min_confidence: float = 0.5,
    split_numbers: bool = False,
) -> DataFrame:
    """Add `spans`, the personal data found in the full `text`, each with `kind`, `start`, `end` and `found_by`.

    `found_by` is "rule", "learning" or, with `split_numbers`, "part" when a rule matches part of a run of adjacent
    numbers. Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by kind in
    rule order, and may overlap. If kinds tie on confidence, the alphabetically last one is used.

    `seeds` (`kind`, `value`) can supply additional known identifiers of any kind, length and shape, such as names.
    They are matched on word boundaries. Null and empty texts have no spans, and memory use is proportional to
    text length. Duplicate texts and identifiers do not increase a pattern's confidence.
    """
    packed = docs.select(
        F.struct(*columns_except(docs, "spans")).alias("row"), text_key()
    )
    mentions = find_mentions(docs, seeds)
    known = _known_identifiers(mentions, seeds)
    patterns = _bootstrap_patterns(mentions, known, iterations, min_confidence)
    joined = join_dimension(
        packed, _learned_spans(mentions, known, patterns), "text_key", "text_key"
    )

    def to_output_span(span: Column) -> Column:
        return make_struct(
            kind=span["kind"], start=span["start"], end=span["end"], found_by=span["by"]
        )

    spans = F.concat(
        rule_spans(F.make_valid_utf8("row.text"), split_numbers),
        F.coalesce("learned", F.array()),
    )
    return joined.withColumn(
        "spans", F.transform(F.sort_array(spans), to_output_span)
    ).select("row.*", "spans")


def redact_personal_data(
    docs: DataFrame, *, split_numbers: bool = True, **options
) -> DataFrame:
    """Replace each span found by `with_personal_data` with its kind, such as "[EMAIL]". Other columns are unchanged."""
    packed = docs.select(F.struct("*").alias("document"), "text")
    annotated = with_personal_data(packed, split_numbers=split_numbers, **options)
    redacted = replace_spans(
        F.make_valid_utf8("text"),
        F.col("spans"),
        lambda span: F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")),
    )
    return annotated.select(
        F.col("document").withField("text", redacted).alias("document")
    ).select("document.*")


def learn_trusted_patterns(
    docs: DataFrame,
    *,
    seeds: DataFrame | None = None,
    iterations: int = 4,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return the `pattern`, `kind` and `confidence` of each context that `with_personal_data` learns, for review."""
    mentions = find_mentions(docs, seeds)
    return _bootstrap_patterns(
        mentions, _known_identifiers(mentions, seeds), iterations, min_confidence
    )


def find_mentions(docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Return the candidate identifiers per distinct text, with offsets, `value`, `patterns` and nullable `rule_kind`."""
    text = F.make_valid_utf8("text")
    candidate_docs = docs.filter(text.rlike(r"[0-9@]|[\[(](?:at|dot)[\])]"))
    matches = candidate_docs.select(
        text_key(), F.inline(regex_matches(text, _CANDIDATE_PATTERN))
    )
    if seeds is not None:
        matches = matches.union(_find_seed_occurrences(docs, seeds))

    def normalize_context(column_name: str) -> Column:
        return F.trim(F.regexp_replace(F.lower(column_name), r"\s+", " "))

    def hash_if_too_long(pattern: Column) -> Column:
        return F.when(
            F.length(pattern) > _MAX_READABLE_PATTERN_LENGTH, F.sha2(pattern, 256)
        ).otherwise(pattern)

    max_window_size = max(_CONTEXT_WINDOW_SIZES)
    context = make_struct(
        before=F.substring_index(normalize_context("before"), " ", -max_window_size),
        slot=F.format_string("<%s>", _value_shape(F.col("value"))),
        after=F.substring_index(normalize_context("after"), " ", max_window_size),
    )
    windows = F.array(
        *(
            F.struct(F.substring_index("before", " ", -n_words), F.lit(""))
            for n_words in _CONTEXT_WINDOW_SIZES
        ),
        *(
            F.struct(F.lit(""), F.substring_index("after", " ", n_words))
            for n_words in _CONTEXT_WINDOW_SIZES
        ),
    )
    windows_with_letters = F.filter(
        F.array_distinct(windows),
        lambda window: F.concat(window.col1, window.col2).rlike(r"\p{L}"),
    )
    patterns = F.transform(
        windows_with_letters,
        lambda window: hash_if_too_long(
            F.trim(F.concat_ws(" ", window.col1, "slot", window.col2))
        ),
    )
    mention_columns = ["text_key", "start", "end", "value"]
    mentions = matches.select(*mention_columns, expand_struct(context)).select(
        *mention_columns, patterns.alias("patterns")
    )
    return checkpoint(
        mentions.distinct().withColumn("rule_kind", rule_kind(F.col("value")))
    )


def _value_shape(value: Column) -> Column:
    """Return the first matching `_SHAPE_PATTERNS` key, or else mask runs of capitals as A, other letters as a, digits as 9."""
    masked = value
    for run_pattern, replacement in (
        (r"\p{Lu}++", "A"),
        (r"[\p{L}&&\P{Lu}]++", "a"),
        ("[0-9]++", "9"),
    ):
        masked = F.regexp_replace(masked, run_pattern, replacement)
    return F.coalesce(
        *(
            F.when(value.rlike(pattern), name)
            for name, pattern in _SHAPE_PATTERNS.items()
        ),
        masked,
    )


def _find_seed_occurrences(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find occurrences of `seeds` by generating token n-grams of each seed length and joining on the seed values."""
    seed_values = checkpoint(
        seeds.select(F.trim("value").alias("value")).filter("value != ''").distinct()
    )
    ngram_sizes = [
        size
        for (size,) in seed_values.select(
            F.regexp_count("value", F.lit(_TOKEN_PATTERN))
        )
        .distinct()
        .collect()
        if size
    ]
    texts = docs.select(text_key(), F.make_valid_utf8("text").alias("text"))

    def build_ngrams(tokens: Column) -> Column:
        def ngrams_of_size(size: Column) -> Column:
            def ngram_at(token: Column, i: Column) -> Column:
                rest = F.transform(
                    F.slice(tokens, i + 2, size - 1),
                    lambda next_token: F.concat(next_token.before, next_token.value),
                )
                value = F.concat(token["value"], F.array_join(rest, ""))
                return make_struct(
                    start=token["start"],
                    end=token["start"] + F.length(value),
                    value=value,
                )

            return F.transform(tokens, ngram_at)

        return F.flatten(
            F.transform(F.lit(ngram_sizes).cast("array<int>"), ngrams_of_size)
        )

    candidates = texts.select(
        "text_key",
        F.inline(let(regex_matches(F.col("text"), _TOKEN_PATTERN), build_ngrams)),
    )
    matches_by_text = join_dimension(
        candidates, seed_values, "value", "text_key", "inner"
    ).groupBy("text_key")
    spans = checkpoint(
        matches_by_text.agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
    )
    matched_texts = join_dimension(texts, spans, "text_key", "text_key", "inner")
    return matched_texts.select(
        "text_key", F.inline(spans_to_matches(F.col("text"), F.col("spans")))
    )


def _known_identifiers(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    known = mentions.select("value", F.col("rule_kind").alias("kind"))
    if seeds is not None:
        known = known.unionByName(seeds.select("value", "kind"))
    return checkpoint(
        _select_most_confident(
            known.dropna().withColumn("confidence", F.lit(1.0)), "value"
        )
    )


def _bootstrap_patterns(
    mentions: DataFrame, seeds: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    edges = checkpoint(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    match_counts = checkpoint(
        edges.groupBy("pattern").agg(F.count("*").alias("framed"))
    )

    def find_trusted_patterns(known: DataFrame) -> DataFrame:
        evidence = join_dimension(edges, known, "value", "pattern", "inner")
        support = evidence.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support")
        )
        confidence = _wilson_lower_bound(F.col("support"), F.col("framed")).alias(
            "confidence"
        )
        scored = support.join(match_counts, "pattern").select(
            "pattern", "kind", confidence
        )
        return checkpoint(scored.filter(F.col("confidence") >= min_confidence))

    patterns = find_trusted_patterns(seeds)
    previous_count = 0
    for _ in range(iterations - 1):
        if (pattern_count := patterns.count()) <= previous_count:
            break
        inferred = join_dimension(edges, patterns, "pattern", "value", "inner").drop(
            "pattern"
        )
        patterns = find_trusted_patterns(
            checkpoint(_select_most_confident(seeds.unionByName(inferred), "value"))
        )
        previous_count = pattern_count
    return patterns


def _learned_spans(
    mentions: DataFrame, seeds: DataFrame, patterns: DataFrame
) -> DataFrame:
    """Collect, per text, the spans of mentions that match no rule but do match a seed or a trusted pattern."""
    unmatched = mentions.filter(F.col("rule_kind").isNull())
    span_keys = ["text_key", "start", "end"]
    contexts = unmatched.select(*span_keys, F.explode("patterns").alias("pattern"))
    pattern_matches = join_dimension(
        contexts, patterns, "pattern", "text_key", "inner"
    ).drop("pattern")
    seed_matches = join_dimension(
        unmatched.select(*span_keys, "value"), seeds, "value", "text_key", "inner"
    ).drop("value")
    learned = _select_most_confident(
        pattern_matches.unionByName(seed_matches), *span_keys
    )
    spans = F.collect_list(
        make_span(F.col("kind"), F.col("start"), F.col("end"), "learning")
    )
    return checkpoint(learned.groupBy("text_key").agg(spans.alias("learned")))


def _select_most_confident(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select(*keys, "best.*")
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval, so that a few chance matches yield low confidence."""
    margin = _Z_SCORE * F.sqrt(
        successes * (trials - successes) / trials + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
