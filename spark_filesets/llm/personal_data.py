"""Detect and redact personally identifiable information (PII), and terms that could re-identify it after masking.

The protected *entities* are e-mail addresses, IP addresses, card numbers, phone numbers and any custom entities. The
information content of an entity c is IC(c) = -log p(c), and its pointwise mutual information with a term t is
PMI(c; t) = log p(c | t) / p(c). The ratio PMI / IC is the term's *disclosure* score: 0 if the term is independent of c,
and 1 if it only occurs with c, as a surname or street name might. All probabilities are relative document frequencies.
A term is a unigram or a bigram, since a common first name and a common surname can be unique in combination.

In a document that mentions c, a term above the disclosure threshold is generalised until it no longer exceeds it, or
removed if even its most general form does. Documents without an entity are unchanged.

Only built-in Spark functions are used. Texts that match no pattern are scanned, but never materialised or shuffled.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    concat,
    count_distinct,
    expr,
    forall,
    get,
    inline,
    inline_outer,
    isnotnull,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from spark_filesets.functions.skew import salted_join, with_group_totals
from spark_filesets.llm import spans
from spark_filesets.llm.batches import column, clean_text_column
from spark_filesets.llm.id_sets import IdSet
from spark_filesets.workspace import (
    lookup_table,
    scratch_table,
    scratch_table_with_metrics,
)

TERM_KIND = "term"

_LETTER = r"[\p{L}\p{M}\p{N}]"
_WORD = f"{_LETTER}++"
_REMOVED = "[REMOVED]"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, "[.]"),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, pos_from_right: Column) -> Column:
        return (
            when(pos_from_right % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class PiiPattern:
    """A regex detector for one kind of PII.

    ``cue`` is a substring present in every match of ``pattern``, used as a prefilter. ``is_valid`` validates a match,
    and ``entity`` normalises it to an entity key.
    """

    name: str
    cue: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    entity: Callable[[Column], Column] = lower

    def may_be_in(self, text: Column) -> Column:
        return text.contains(self.cue) & text.rlike(self.pattern)


# The patterns are anchored to the start of a character run and use possessive quantifiers. They give the same matches
# as the naive regexes, which would take quadratic time or overflow the stack on long runs.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PiiPattern(
        "ip", ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    PiiPattern(
        "card", "", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card_number, _extract_digits
    ),
    PiiPattern(
        "phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
)


def named(kind: str, names: Sequence[str]) -> PiiPattern:
    """Build a pattern from a list of entity names, such as people or diagnoses.

    Matches whole words, ignoring differences in case and whitespace. The longest match at each position is used.
    """
    if (
        kind == TERM_KIND
        or isinstance(names, str)
        or not names
        or not all(name.split() for name in names)
    ):
        raise ValueError(
            f"a list of names that are not blank is needed, of another kind than {TERM_KIND!r}"
        )
    longest_first = sorted(
        {" ".join(name.split()) for name in names}, key=lambda name: (-len(name), name)
    )
    alternatives = "|".join(
        r"\s++".join(map(re.escape, name.split())) for name in longest_first
    )
    pattern = f"(?iu)(?<!{_LETTER})(?:{alternatives})(?!{_LETTER})"
    return PiiPattern(
        kind,
        "",
        pattern,
        entity=lambda value: regexp_replace(lower(value), r"\s+", " "),
    )


def stems(word: Column) -> Column:
    """Generalise a word to its four- and two-character prefixes, appending ``*`` when it is truncated."""
    prefixes = (
        when(length(word) > n, concat(substring(word, 1, n), lit("*"))) for n in (4, 2)
    )
    return array(*(prefix.otherwise(word) for prefix in prefixes))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for detecting and generalising terms that disclose an entity.

    A term co-occurs with an entity if it is within ``reach`` words on either side of a mention, stopping at the next
    mention of the same kind. It is *disclosing* if its score exceeds ``max_disclosure`` and it co-occurs in at least
    ``min_contexts`` distinct contexts, so duplicate passages count only once. ``generalise`` maps a lower-case word to
    an array of increasingly general forms, e.g. from a taxonomy. A form occurs wherever a word that maps to it does.

    With ``pairs``, forms of adjacent words at the same array index are also scored as bigrams, so shorter arrays should
    be padded by repeating a form. Most bigrams are rare by chance, so they have their own threshold,
    ``min_pair_contexts``. Both words of a disclosing bigram are redacted, unless one is already redacted as a unigram.
    Edited copies count as distinct contexts, so drop near duplicates first.

    ``kinds`` lists the entity patterns to protect, e.g. ``(*PII_PATTERNS, named("diagnosis", [...]))``.
    """

    max_disclosure: float = 0.9
    min_contexts: int = 3
    reach: int = 12
    generalise: Callable[[Column], Column] = stems
    pairs: bool = True
    min_pair_contexts: int = 3
    kinds: Sequence[PiiPattern] = PII_PATTERNS

    def forms(self, word: Column) -> Column:
        return concat(array(word), self.generalise(word))

    def terms(self, df: DataFrame) -> DataFrame:
        """Explode the ``words`` array into ``term, is_pair`` rows. Bigrams never span a null element.

        Unlike higher-order array functions, these steps support codegen. An input row may yield duplicate terms.
        """
        other_cols = [name for name in df.columns if name != "words"]
        words = col("words") if self.pairs else array_distinct("words")
        next_words = F.slice("words", 2, size("words") if self.pairs else 0)
        word_pairs = df.select(
            *other_cols,
            inline_outer(arrays_zip(words, next_words)).alias("word", "next"),
        )
        lowercased = word_pairs.where("word IS NOT NULL").withColumns(
            {name: lower(name) for name in ("word", "next")}
        )
        next_forms = when(isnotnull("next"), self.forms(col("next"))).otherwise(array())
        by_level = inline_outer(arrays_zip(self.forms(col("word")), next_forms)).alias(
            "form", "next_form"
        )
        ngrams = posexplode_outer(
            array("form", _make_bigram(col("form"), col("next_form")))
        )
        terms = lowercased.select(*other_cols, by_level).select(
            *other_cols, ngrams.alias("place", "term")
        )
        return terms.where("term IS NOT NULL").select(
            *other_cols, "term", expr("place = 1 AS is_pair")
        )


# Most entities are mentioned only once. This policy also redacts rare words near a single mention, at the cost of some
# false positives.
STRICT_POLICY = RedactionPolicy(min_contexts=1)


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Scan each row's full ``text`` for PII and add a ``spans`` array of ``kind, start, end, replacement`` structs.

    Spans are sorted by position and use code point offsets with an exclusive end. Each entity kind yields its leftmost
    non-overlapping matches, excluding invalid ones; different kinds may overlap. Disclosing words are reported with
    kind ``term`` unless they start inside an entity. A score equal to ``max_disclosure`` is not flagged.

    Texts may have any length, and null or empty texts have no spans. Every row counts as a document, including
    duplicates and rows without an id. Other columns pass through regardless of name, except that an existing ``spans``
    column is replaced. Empty input returns no rows.
    """
    other_cols = (
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "spans"
    )
    return _with_spans(docs, policy).select(*other_cols, "spans")


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact the spans that :func:`find_personal_data` finds in ``text``, preserving all rows and columns.

    Entities are replaced by their kind in brackets, and disclosing words by their most specific safe form or
    ``[REMOVED]``. Texts without spans, including nulls, are unchanged. If ``n_chars`` exists, it is recomputed for
    redacted texts.
    """
    row, has_spans = col("row"), size("spans") > 0
    redacted_text = spans.replace_spans(make_valid_utf8(row["text"]), col("spans"))
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_cols["n_chars"] = when(has_spans, n_chars).otherwise(row["n_chars"])
    redacted_docs = _with_spans(docs, policy).withColumn(
        "text", when(has_spans, redacted_text).otherwise(row["text"])
    )
    return redacted_docs.select(
        *(updated_cols.get(name, row[name]).alias(name) for name in docs.columns)
    )


def find_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``entity, term, n_entity, n_term, n_both, disclosure`` for every term that discloses an entity.

    Counts are document frequencies, and input is handled as in :func:`find_personal_data`. An entity mentioned in every
    document has zero information content, so no term discloses it.
    """
    return _compute_disclosures(
        docs, _find_candidate_docs(docs.select("text"), policy), policy
    )


def _with_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``row, spans`` for each document, where ``row`` is a struct of its original columns."""
    candidate_docs = _find_candidate_docs(docs, policy)
    disclosures = scratch_table(_compute_disclosures(docs, candidate_docs, policy))
    term_spans = lookup_table(
        _find_disclosing_spans(
            candidate_docs, _explode_mentions(candidate_docs), disclosures, policy
        ),
        row_bytes="aggregate(terms, 32L, (total, span) -> total + 64 + octet_length(span.replacement))",
    )
    masks = expr(
        "transform(mentions, m -> struct(m.kind, m.start, m.end, '[' || upper(m.kind) || ']'))"
    ).cast(_SPANS_TYPE)
    sorted_spans = spans.transform_sorted_spans(
        concat(masks, coalesce("terms", array())),
        lambda span, max_end: when(
            (span["kind"] != TERM_KIND) | (span["start"] >= max_end), span
        ),
    )
    annotated_docs = candidate_docs.join(term_spans, "doc", "left").select(
        "row", array_compact(sorted_spans).alias("spans")
    )
    return annotated_docs.union(
        docs.where(~_may_contain_pii(policy)).select(
            _row_struct(docs), array().cast(_SPANS_TYPE)
        )
    )


def _row_struct(docs: DataFrame) -> Column:
    return struct(*map(column, docs.columns)).alias("row")


def _may_contain_pii(policy: RedactionPolicy) -> Column:
    def matches_any_pattern(text: Column) -> Column:
        return functools.reduce(
            operator.or_, (kind.may_be_in(text) for kind in policy.kinds)
        )

    return spans.evaluate_once(clean_text_column(), matches_any_pattern)


def _make_bigram(form: Column, next_form: Column) -> Column:
    return concat(form, lit(" "), next_form)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _find_candidate_docs(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Materialise ``doc, row, mentions`` for rows that match any pattern. ``doc`` is a surrogate key."""

    def build_mention(kind: PiiPattern, match: Column) -> Column:
        left_context = reverse(
            F.slice(reverse(_extract_words(match["before"])), 1, policy.reach)
        )
        right_context = F.slice(_extract_words(match["after"]), 1, policy.reach)
        return struct(
            lit(kind.name).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            concat(lit(f"{kind.name}:"), kind.entity(match["value"])).alias("entity"),
            concat(left_context, array(lit(None)), right_context).alias("words"),
        )

    def find_mentions(kind: PiiPattern, text: Column) -> Column:
        matches = F.filter(
            spans.find_matches(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        return when(
            kind.may_be_in(text),
            transform(matches, lambda match: build_mention(kind, match)),
        ).otherwise(array())

    mentions = spans.evaluate_once(
        clean_text_column(),
        lambda text: concat(*(find_mentions(kind, text) for kind in policy.kinds)),
    )
    doc_key = monotonically_increasing_id().alias("doc")
    return scratch_table(
        docs.where(_may_contain_pii(policy)).select(
            doc_key, _row_struct(docs), mentions.alias("mentions")
        )
    )


def _explode_mentions(candidate_docs: DataFrame) -> DataFrame:
    return candidate_docs.select("doc", inline("mentions")).withColumn(
        "context", xxhash64("words")
    )


def _compute_disclosures(
    docs: DataFrame, candidate_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    mentions = _explode_mentions(candidate_docs)
    # Prune entities with too few distinct contexts before exploding their context words.
    frequent_mentions = with_group_totals(
        mentions,
        ["entity"],
        spread_by=["doc"],
        having=f"n_contexts >= {min(policy.min_contexts, policy.min_pair_contexts)}",
        n_entity="count(DISTINCT doc)",
        n_contexts="count(DISTINCT context)",
    )
    min_support = when(bool_and("is_pair"), policy.min_pair_contexts).otherwise(
        policy.min_contexts
    )
    cooccurrences = scratch_table(
        policy.terms(
            frequent_mentions.select("entity", "n_entity", "doc", "context", "words")
        )
        .groupBy("entity", "n_entity", "term")
        .agg(
            count_distinct("doc").alias("n_both"),
            (count_distinct("context") >= min_support).alias("is_attested"),
        )
        .where("is_attested")
    )
    info_content = log(lit(docs.count()) / col("n_entity"))
    disclosure = try_divide(
        info_content + log(col("n_both") / col("n_term")), info_content
    ).alias("disclosure")

    def filter_disclosing(entity_terms: DataFrame, doc_freqs: DataFrame) -> DataFrame:
        joined = salted_join(
            entity_terms.drop("n_term"), doc_freqs, ["term"], spread_by=["entity"]
        )
        scored = joined.select(
            "entity", "term", "n_entity", "n_term", "n_both", disclosure
        )
        return scored.where(col("disclosure") > policy.max_disclosure)

    # Disclosure only decreases as document frequency grows, so prune in stages: context windows eliminate the most common
    # terms, candidate documents eliminate most others, and only rare terms are counted across the full corpus.
    candidates = filter_disclosing(
        cooccurrences,
        _document_frequencies(policy.terms(mentions.select("doc", "words"))),
    )
    for texts in (candidate_docs.select("row.text"), docs):
        candidates, metrics = scratch_table_with_metrics(candidates, n_rows="count(*)")
        if not metrics["n_rows"]:
            break
        words = texts.select(
            monotonically_increasing_id().alias("doc"),
            _extract_words(clean_text_column()).alias("words"),
        )
        candidates = filter_disclosing(
            candidates,
            _document_frequencies(
                scratch_table(_filter_by_term_hash(candidates, policy.terms(words)))
            ),
        )
    return candidates


def _filter_by_term_hash(terms: DataFrame, df: DataFrame) -> DataFrame:
    """Keep rows of ``df`` whose ``term`` hash matches one in ``terms``. Other rows are usually dropped without a shuffle."""
    term_hashes = IdSet(terms.selectExpr("xxhash64(term) AS id").distinct())
    return term_hashes.among(df.withColumn("id", xxhash64("term"))).drop("id")


def _document_frequencies(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("term").agg(count_distinct("doc").alias("n_term"))


def _find_disclosing_spans(
    candidate_docs: DataFrame,
    mentions: DataFrame,
    disclosures: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return ``doc, terms``: the spans of words, anywhere in a document, with a form that discloses one of its entities."""
    at_risk_mentions = salted_join(
        mentions,
        disclosures.select("entity").distinct(),
        ["entity"],
        "left_semi",
        spread_by=["doc"],
    )
    term_positions = _extract_term_positions(
        IdSet(at_risk_mentions.select("doc").distinct()).among(candidate_docs), policy
    )
    candidate_positions = scratch_table(
        _filter_by_term_hash(disclosures, term_positions)
    )
    doc_terms = candidate_positions.select("doc", "term").distinct()
    disclosing_terms = salted_join(
        doc_terms, disclosures.select("term", "entity"), ["term"], spread_by=["doc"]
    ).join(mentions, ["doc", "entity"], "left_semi")
    matches = scratch_table(
        candidate_positions.join(disclosing_terms, ["doc", "term"], "left_semi").drop(
            "term"
        )
    )
    unigram_matches = matches.where("partner IS NULL").selectExpr(
        "doc", "level", "start AS partner"
    )
    return (
        matches.join(unigram_matches, ["doc", "level", "partner"], "left_anti")
        .where("broader IS DISTINCT FROM word")
        .groupBy("doc", "start", "end")
        .agg(expr(f"coalesce(max_by(broader, level), '{_REMOVED}') AS replacement"))
        .groupBy("doc")
        .agg(
            expr(
                f"collect_list(struct('{TERM_KIND}' AS kind, start, end, replacement)) AS terms"
            )
        )
    )


def _extract_term_positions(
    candidate_docs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``doc, start, end, word, level, broader, term, partner`` for every unigram and bigram of word forms.

    ``level`` is the generalisation level (0 for the word itself), and ``partner`` is the start offset of the other word
    in a bigram.
    """

    def with_forms(word: Column) -> Column:
        forms = spans.evaluate_once(lower(word["value"]), policy.forms)
        return struct(
            word["start"].alias("start"), word["end"].alias("end"), forms.alias("forms")
        )

    def with_adjacent_words(words: Column) -> Column:
        def get_fields(index: Column, prefix: str, *extra_fields: str) -> list[Column]:
            return [
                get(words, index)[name].alias(prefix + name)
                for name in ("start", "forms", *extra_fields)
            ]

        return transform(
            words,
            lambda _, i: struct(
                *get_fields(i, "", "end"),
                *get_fields(i - 1, "left_"),
                *get_fields(i + 1, "right_"),
            ),
        )

    def build_term(text: Column, partner_start: Column) -> Column:
        return struct(text.alias("term"), partner_start.alias("partner"))

    form, level = col("form"), col("level")
    terms = [build_term(form, lit(None).cast("int"))]
    if policy.pairs:
        terms.append(
            build_term(_make_bigram(get("left_forms", level), form), col("left_start"))
        )
        terms.append(
            build_term(
                _make_bigram(form, get("right_forms", level)), col("right_start")
            )
        )
    words = transform(
        spans.find_matches(make_valid_utf8("row.text"), _WORD), with_forms
    )
    word = get("forms", 0).alias("word")
    broader_form = get("forms", level + 1).alias("broader")
    return (
        candidate_docs.select(
            "doc", inline(spans.evaluate_once(words, with_adjacent_words))
        )
        .select("*", posexplode_outer("forms").alias("level", "form"))
        .select(
            "doc",
            "start",
            "end",
            word,
            level,
            broader_form,
            inline_outer(array(*terms)),
        )
        .where("term IS NOT NULL")
    )
