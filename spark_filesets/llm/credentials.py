"""Secret scanning that classifies each candidate using corpus-wide ownership counts.

Regex patterns find candidates, and only their digests leave the task. Counting distinct repositories and
owners per digest separates widely copied example keys from values that belong to a single owner, however
often that owner has duplicated them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spark_filesets.errors import FilesetError
from spark_filesets.functions.skew import salted_join
from spark_filesets.llm.batches import (
    Columns,
    column,
    flat_map_texts,
    prepare_session,
    clean_text_column,
)
from spark_filesets.workspace import (
    fits_broadcast,
    scratch_table,
    scratch_table_with_metrics,
)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


class SecretPattern(NamedTuple):
    """A secret format: ``prefix`` plus at least ``least`` characters from ``alphabet``, directly after ``context``.

    The regex fragments must be valid in both Python and RE2.
    """

    name: str
    context: str
    prefix: str
    alphabet: str
    least: int

    @property
    def screen(self) -> str:
        """Prefilter regex that matches every text containing this kind of secret."""
        return f"{self.context}{self.prefix}{self.alphabet}{{{self.least}}}"


BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    SecretPattern("access", "", "AKIA", "[A-Z0-9]", 14),
    SecretPattern("hex", "", "", "[0-9a-f]", 16),
)

# The published formats of other common credentials.
SECRET_PATTERNS = (
    *BASE_SECRET_PATTERNS,
    SecretPattern(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,4}",
        "",
        r"[A-Za-z0-9+/=\r\n]",
        40,
    ),
    SecretPattern("github", r"\b", "(?:gh[oprsu]|github_pat)_", "[A-Za-z0-9_]", 30),
    SecretPattern("slack", r"\b", "xox[abprs]-", "[A-Za-z0-9-]", 20),
    SecretPattern("google", r"\b", "AIza", "[A-Za-z0-9_-]", 35),
    SecretPattern("stripe", r"\b", "[rs]k_live_", "[A-Za-z0-9]", 20),
    SecretPattern("jwt", r"\b", "eyJ", "[A-Za-z0-9_.-]", 40),
    SecretPattern("bearer", r"\bBearer ", "", "[A-Za-z0-9+/_.~=-]", 20),
    SecretPattern(
        "url_password",
        "://[A-Za-z][A-Za-z0-9_-]{0,63}:",
        "",
        "[A-Za-z0-9!$%*+._~=-]",
        8,
    ),
)

_PLACEHOLDER = re.compile(
    "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{6}|12345678|abcdefgh"
)
_NUMBER = re.compile("[0-9]+(?:e[0-9]{0,3}|[df])?")
# Unquoted expressions assigned in source code: a call or subscript, a dotted name, or a variable named after a secret.
_CODE = re.compile(
    r"""(?<!["']) (?: [a-z_.]++ [0-9]{0,3}+ [a-z_.]*+ [(\[]
                    | (?= [a-z_]+\.[a-z_] | [a-z_]*(?:key|passw|secret|token) ) [a-z_.]++ (?![0-9+/=-]) )""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
_MIN_ENTROPY_BITS = 2.5
_CANDIDATE_SCHEMA = "kind string, start bigint, value_start bigint, end bigint, digest binary, looks_live boolean"


def find_secrets(
    docs: DataFrame,
    *,
    owner: str = "source",
    repository: str = "doc_id",
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS,
    min_owners: int = 3,
    min_repositories: int = 5,
) -> DataFrame:
    """Return ``doc_id, kind, start, value_start, end, n_repositories, n_owners, verdict`` for every candidate.

    Each pattern finds its leftmost non-overlapping matches in ``text`` and drops those that are too short. A match
    spans ``start`` to ``end`` (exclusive), in code points, and its value begins at ``value_start``. A value is an
    ``example`` if it has at least ``min_owners`` owners and ``min_repositories`` repositories. Otherwise it is
    ``live`` if it looks random, and a ``placeholder`` if it is a dummy value, a numeric literal or source code.
    ``owner`` and ``repository`` are column names; null counts as a distinct value in both.

    Null or empty text yields no candidates, and duplicate rows count once. Rows with a null or duplicate id are
    still scanned, and a trailing ``text_hash`` column distinguishes their texts. Texts are never truncated, other
    columns are ignored regardless of name, and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        row_indices, *columns = list(zip(*_find_candidates(texts, kinds))) or [()] * 7
        return np.array(row_indices, np.int64), columns

    ownership_cols = column(owner).alias("owner"), column(repository).alias(
        "repository"
    )
    scan_input = docs.select("doc_id", text_hash(), "text", *ownership_cols)
    candidates = scratch_table(
        flat_map_texts(
            scan_input, scan_batch, _CANDIDATE_SCHEMA, scan_input.drop("text").columns
        )
    )
    ownership_counts = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    verdict = f"""CASE WHEN n_owners >= {min_owners} AND n_repositories >= {min_repositories} THEN '{EXAMPLE}'
                       WHEN looks_live THEN '{LIVE}' ELSE '{PLACEHOLDER}' END AS verdict"""
    spans = candidates.drop("owner", "repository").distinct()
    return salted_join(
        spans, ownership_counts, ["digest"], spread_by=["doc_id", "start"]
    ).selectExpr(
        "doc_id",
        "kind",
        "start",
        "value_start",
        "end",
        "n_repositories",
        "n_owners",
        verdict,
        "text_hash",
    )


def text_hash() -> Column:
    """Return the hash column that, with ``doc_id``, is the join key from :func:`find_secrets` spans to their text."""
    return xxhash64("text").alias("text_hash")


def with_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which has one row per ``doc_id, text_hash``, to ``df``. The id match is null-safe."""
    findings = findings.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    join_condition = expr("doc_id <=> found_id AND text_hash = found_hash")
    return df.join(findings, join_condition, "left").drop("found_id", "found_hash")


def redact(
    docs: DataFrame,
    spans: DataFrame,
    mask: str = "[SECRET]",
    *,
    kinds: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Replace the values at ``spans`` (from :func:`find_secrets`) with ``mask``, merging overlapping spans.

    All rows and columns are preserved, null text stays null, and ``n_chars``, if present, is updated to match the
    new text. If the spans are too large to broadcast, only texts that match one of ``kinds`` are shuffled for the
    join. A span of any other kind therefore raises :class:`FilesetError`.
    """
    sorted_spans = sort_array(
        collect_set(struct(col("value_start").alias("start"), "end"))
    ).alias("spans")
    other_kind = F.max(
        when(~col("kind").isin([kind.name for kind in kinds]), col("kind"))
    ).alias("other_kind")
    spans_by_text, metrics = scratch_table_with_metrics(
        spans.groupBy("doc_id", "text_hash").agg(sorted_spans, other_kind),
        n_bytes="coalesce(sum(48 + 32 * size(spans)), 0)",
        other_kind="max(other_kind)",
    )
    if metrics["other_kind"] is not None:
        raise FilesetError(
            f"{metrics['other_kind']!r} is not among the kinds to redact"
        )
    prepare_session(docs.sparkSession)
    if fits_broadcast(docs.sparkSession, metrics["n_bytes"]):
        return _apply_masks(docs, broadcast(spans_by_text), mask)

    @arrow_udf("boolean")
    def has_candidate(texts: pa.Array) -> pa.Array:
        return _may_contain_secret(texts, kinds)

    return docs.where(~has_candidate(clean_text_column())).union(
        _apply_masks(
            docs.where(has_candidate(clean_text_column())), spans_by_text, mask
        )
    )


def _apply_masks(docs: DataFrame, spans_by_text: DataFrame, mask: str) -> DataFrame:
    keyed_docs = docs.select(
        "doc_id", text_hash(), "text", struct(*map(column, docs.columns)).alias("row")
    )

    @arrow_udf("string")
    def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text_spans and mask.join(_split_around_spans(text, text_spans))
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    redacted_text = mask_spans(
        when(col("spans").isNotNull(), clean_text_column()), "spans"
    )
    updated_cols = {"text": redacted_text, "n_chars": length(redacted_text)}
    return with_findings(keyed_docs, spans_by_text).select(
        *(
            (
                coalesce(
                    updated_cols[name].cast(docs.schema[name].dataType),
                    col("row")[name],
                ).alias(name)
                if name in updated_cols
                else col("row")[name].alias(name)
            )
            for name in docs.columns
        )
    )


def _split_around_spans(text: str, spans: list[dict[str, int]]) -> Iterator[str]:
    """Yield the substrings before, between and after ``spans``, which must be sorted."""
    offset = 0
    for span in spans:
        if span["start"] >= offset:
            yield text[offset : span["start"]]
        offset = max(offset, span["end"])
    yield text[offset:]


def _may_contain_secret(texts: pa.Array, kinds: Sequence[SecretPattern]) -> pa.Array:
    return pc.match_substring_regex(texts, "|".join(kind.screen for kind in kinds))


def _find_candidates(texts: pa.Array, kinds: Sequence[SecretPattern]) -> list[tuple]:
    """Extract candidate secrets, prefiltering in one linear RE2 pass to the few texts with a long enough match."""
    matching_indices = pc.indices_nonzero(_may_contain_secret(texts, kinds))
    candidates = []
    for kind in kinds:
        pattern = re.compile(
            f"{kind.context}(?P<value>{kind.prefix}(?P<body>{kind.alphabet}+))",
            re.ASCII,
        )
        for row_index in matching_indices.filter(
            _may_contain_secret(texts.take(matching_indices), [kind])
        ).to_pylist():
            for match in pattern.finditer(texts[row_index].as_py()):
                if len(match["body"]) >= kind.least:
                    digest = hashlib.sha256(match["value"].encode()).digest()
                    span = match.start(), *match.span("value")
                    candidates.append(
                        (row_index, kind.name, *span, digest, _looks_live(kind, match))
                    )
    return candidates


def _looks_live(kind: SecretPattern, match: re.Match) -> bool:
    """Return whether a value has enough entropy and is not a placeholder, a numeric literal or source code."""
    body = match["body"]
    entropy = -sum(
        n / len(body) * math.log2(n / len(body)) for n in Counter(body).values()
    )
    if entropy < _MIN_ENTROPY_BITS or _PLACEHOLDER.search(body):
        return False
    if kind.prefix:
        return True
    return not (
        _CODE.match(match.string, match.start("value"))
        if kind.context
        else _NUMBER.fullmatch(body)
    )
