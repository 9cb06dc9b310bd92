"""Finding personal data by bootstrapping from rules, with built-in functions only.

Rules find what has a known format. Those finds are the *seeds*. The words around every
identifier-like string in the corpus form *patterns*, and patterns and *instances* (the distinct
strings) form a graph. Each round scores a pattern by how many of its instances are known to be of
one kind, and then scores unknown instances by the reliable patterns that they occur in. If "call me
on" is mostly followed by known phone numbers, the unformatted number after it is one too, and
teaches further patterns in the next round.

Only distinct edges count, so copies of a page do not make a pattern more reliable.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    forall,
    get,
    greatest,
    inline,
    left,
    lit,
    log2,
    lower,
    md5,
    nullifzero,
    nvl,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from ledgerloom.llm.columns import let, temp_column_names, with_struct_fields
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize, materialize_with_count

_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, found_by: string, confidence: double>>"
_CONTEXT_CHARACTERS = 60


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    parts = split(value, r"\.")
    return forall(parts, lambda part: nvl(part.try_cast("int") <= 255, lit(False)))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class DetectionRule:
    """A format: the leftmost matches of ``pattern`` that do not overlap, if they pass ``check``."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] = lambda value: lit(True)


# Look-behinds and possessive loops change no match. They keep matching linear and off the stack.
RULES = (
    DetectionRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    DetectionRule(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    DetectionRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    DetectionRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
    # Access keys: two common prefixed formats, and forty hex digits in quotes.
    DetectionRule(
        "secret",
        r'\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}|(?<=")[0-9a-f]{40}(?="))\b',
    ),
)
# No rule and no candidate matches a text that lacks all of these.
_PREFILTER_PATTERN = "[0-9@]|AKIA|ghp_"
# A candidate is a number written in groups, or else a word with a digit or an @ in it.
_CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9._%+@/-])(?:[+(]?[0-9][0-9 ().-]*[0-9](?![A-Za-z0-9_@])"
    r"|(?=[A-Za-z._%+/-]*+[0-9@])[A-Za-z0-9]++(?:[._%+@/-][A-Za-z0-9]++)*+)"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """How far the search goes beyond its seeds.

    A pattern is reliable for a kind if at least ``min_support`` of its instances are of that kind,
    and their confidence averages ``min_confidence`` over all its instances and one more. A
    candidate needs an @ or ``min_digits`` digits, which rules out years, prices and versions.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    min_digits: int = 6


def find_personal_data(
    documents: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add to each row the ``spans`` of personal data in its whole ``text``.

    A span has ``start`` and ``end`` (in code points from 0, end exclusive), ``kind``, ``found_by``
    (``rule`` or ``context``) and ``confidence``. Spans are ordered by start, then by kind as in
    ``RULES``; those of different kinds may overlap. ``seeds`` may give further known identifiers
    as ``value`` and ``kind``, also of kinds that have no rule.

    A null or empty text has no spans. Rows with equal texts get equal spans and need no id. An
    instance that fits two kinds equally takes the last by name. A ``spans`` column is replaced.
    An empty table gives no rows.
    """
    text = when(col("text").rlike(_PREFILTER_PATTERN), col("text"))
    mentions = materialize(
        _extract_mentions(documents.filter(text.isNotNull()), bootstrap.min_digits)
    )
    known = learn_identifiers(mentions, bootstrap, seeds)

    key, ruled, learned = temp_column_names(documents, "key", "ruled", "learned")
    span = struct(
        "start", "end", "kind", lit("context").alias("found_by"), "confidence"
    )
    by_context = (
        lookup_join(mentions.filter("rule IS NULL"), known, "value")
        .groupBy(col("text_key").alias(key))
        .agg(collect_set(span).alias(learned))
    )
    # Rules are applied ahead of the join, which then carries no text unless the caller wants it.
    none = array().cast(_SPANS_TYPE)
    rows = documents.withColumns(
        {key: _text_key(), ruled: nvl(let(text, _find_rule_spans), none)}
    )
    rows = lookup_join(rows, materialize(by_context), key, "left")
    spans = _sort_spans(concat(ruled, nvl(learned, none)))
    return with_struct_fields(rows, struct(spans.alias("spans"))).drop(
        key, ruled, learned
    )


def learn_identifiers(
    mentions: DataFrame, bootstrap: BootstrapConfig, seeds: DataFrame | None = None
) -> DataFrame:
    """The ``value``, ``kind`` and ``confidence`` of the seeds and of all that they lead to.

    ``mentions`` has each occurrence's ``value``, its ``patterns`` and the ``rule`` that it fits.
    """
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    certain = mentions.select("value", col("rule").alias("kind"))
    if seeds is not None:
        certain = certain.union(seeds.select("value", "kind"))
    certain = certain.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
    known = materialize(certain.withColumn("confidence", lit(1.0)))

    for _ in range(bootstrap.rounds):
        patterns = _find_reliable_patterns(
            lookup_join(edges, known, "value", "left"), bootstrap
        )
        best = F.max(struct("confidence", "kind"))
        found, count = materialize_with_count(
            lookup_join(edges, patterns, "pattern")
            .groupBy("value")
            .agg(best["kind"].alias("kind"), best["confidence"].alias("confidence"))
            .join(known, "value", "anti")
        )
        if not count:
            break
        known = known.union(found)
    return known


def redact(text: Column, spans: Column) -> Column:
    """The text with ``[kind]`` in place of each of its spans. Overlapping spans become one."""

    def join_parts(bound: Column) -> Column:
        characters = bound["characters"]
        ends = bound["ends"]

        def part(number: Column) -> Column:
            span = get(spans, number)
            start = zeroifnull(get(ends, number - 1))
            length = nvl(span["start"], size(characters)) - start
            label = concat(lit("["), span["kind"], lit("]"))
            gap = F.slice(characters, start + 1, length)
            return when(length >= 0, concat_ws("", gap, label))

        return array_join(transform(sequence(lit(0), size(spans)), part), "")

    ends = _prefix_scan(spans["end"], greatest)
    bound = struct(split(text, "").alias("characters"), ends.alias("ends"))
    return when(size(spans) > 0, let(bound, join_parts)).otherwise(text)


def _find_reliable_patterns(edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Each reliable ``pattern`` with its ``kind`` and ``confidence``.

    Discovered instances count with their own confidence only, so trust fades with each step away
    from the seeds.
    """
    # Decimals add up to the same sum in any order.
    weight = F.sum(col("confidence").cast("decimal(10, 9)"))
    best = F.max(struct("weight", "kind", "instances"))
    return (
        edges.groupBy("pattern", "kind")
        .agg(weight.alias("weight"), F.count("*").alias("instances"))
        .groupBy("pattern")
        .agg(
            best["kind"].alias("kind"),
            best["instances"].alias("support"),
            (best["weight"].cast("double") / (F.sum("instances") + 1)).alias(
                "confidence"
            ),
        )
        .filter(col("support") >= bootstrap.min_support)
        .filter(col("confidence") >= bootstrap.min_confidence)
    )


def _extract_mentions(documents: DataFrame, min_digits: int) -> DataFrame:
    """Each candidate with its place, its patterns, and the kind of the first rule that it fits."""
    value = col("value")
    found = documents.select(
        _text_key().alias("text_key"),
        inline(_find_matches(col("text"), _CANDIDATE_PATTERN)),
    ).filter(value.contains("@") | (F.length(_extract_digits(value)) >= min_digits))

    def context(side: Column, words: str) -> Column:
        plain = trim(regexp_replace(lower(side), r"\s+", " "))
        return regexp_substr(plain, lit(words))

    before = right("before", lit(_CONTEXT_CHARACTERS))
    after = left("after", lit(_CONTEXT_CHARACTERS))
    last_word = context(before, r"\p{L}++\P{L}*+$")
    last_two_words = context(before, r"\p{L}++\P{L}++\p{L}++\P{L}*+$")
    next_word = context(after, r"^\P{L}*+\p{L}++")
    # The slot has a shape, so that a pattern for numbers says nothing about other strings.
    slot = (
        when(value.contains("@"), " <address> ")
        .when(value.rlike("[A-Za-z]"), " <code> ")
        .otherwise(" <number> ")
    )
    patterns = array(
        concat(last_word, slot),
        concat(last_two_words, slot),
        concat(last_word, slot, next_word),
    )
    surrounded = concat(right("before", lit(1)), value, left("after", lit(1)))
    rule = get(let(surrounded, _find_rule_spans), 0)["kind"]
    return found.select(
        "text_key",
        "start",
        "end",
        "value",
        array_compact(patterns).alias("patterns"),
        rule.alias("rule"),
    )


def _find_rule_spans(text: Column) -> Column:
    def spans(rule: DetectionRule) -> Column:
        valid = F.filter(
            _find_matches(text, rule.pattern), lambda match: rule.check(match["value"])
        )
        labels = lit(rule.kind), lit("rule"), lit(1.0)
        return transform(
            valid, lambda match: struct(match["start"], match["end"], *labels)
        )

    return concat(*(spans(rule).cast(_SPANS_TYPE) for rule in RULES))


def _find_matches(text: Column, pattern: str) -> Column:
    """Each match's ``value``, ``start`` and ``end``, and the text ``before`` and ``after`` it."""

    def located(found: Column) -> Column:
        values, gaps = found["values"], found["gaps"]
        steps = transform(values, lambda value, n: F.length(gaps[n]) + F.length(value))
        return transform(
            _prefix_scan(steps, lambda own, earlier: own + earlier),
            lambda end, n: struct(
                values[n].alias("value"),
                (end - F.length(values[n])).alias("start"),
                end.alias("end"),
                gaps[n].alias("before"),
                gaps[n + 1].alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    gaps = split(text, pattern)
    return let(struct(values.alias("values"), gaps.alias("gaps")), located)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Running sums or maxima of numbers that are not negative, in logarithmically many passes."""

    def doubled(partial: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return transform(
            partial, lambda own, n: combine(own, zeroifnull(get(partial, n - reach)))
        )

    def scanned(bound: Column) -> Column:
        levels = sequence(lit(0), log2(size(bound) + 1).cast("int"))
        return aggregate(levels, bound, doubled)

    return let(numbers, scanned)


def _sort_spans(spans: Column) -> Column:
    kinds = lit([rule.kind for rule in RULES])

    def keyed(span: Column) -> Column:
        position = nvl(
            nullifzero(array_position(kinds, span["kind"])), lit(len(RULES) + 1)
        )
        return struct(span["start"], position, span.alias("span"))

    return sort_array(transform(spans, keyed))["span"]


def _text_key() -> Column:
    return md5("text")
