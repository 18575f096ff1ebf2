"""All names, addresses and numbers in this module are synthetic test data."""

import hashlib
import itertools
import math
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, explode, when

from spark_filesets.llm import queries
from spark_filesets.llm.personal_data import (
    STRICT_POLICY,
    PII_PATTERNS,
    RedactionPolicy,
    find_disclosures,
    find_personal_data,
    named,
    sanitise,
)
from spark_filesets.session import session_settings
from tests.llm.corpus import DOCS_SCHEMA, documents, with_clashing_columns
from tests.support import as_dict, assert_same_rows, make_df


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_card(value):
    luhn_sum = sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

PII_TEXTS = [
    "Write to Dr Quillfeather at q@clinic.example about the rash",
    "QUILLFEATHER of Zzyzx is away, so Q@clinic.example bounces",
    "Ask quillfeather in Zzyzx for the form: q@clinic.example",
    "😀 Zzyzx office: q@clinic.example. " + "and so on " * 200 + "signed Quillfeather",
]
CLEAN_TEXTS = [
    f"Dr {word} is in the office, so write about the form"
    for word in ["quilt", "quiller", "queue", "Ask"] * 8
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def entity_spans(docs):
    spans_by_doc = as_dict(find_personal_data(docs), "doc_id", "spans")
    return {
        doc_id: sorted(span[:3] for span in spans if span.kind != "term")
        for doc_id, spans in spans_by_doc.items()
    }


def test_entity_spans_match_reference_detectors(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-+ _é😀(\na1",
        "b.c",
        "@x.y",
        "25",
        "256",
        "007.",
        "1.2.3.",
        "4111 1111 1111 1111",
        "+1 (555) 010",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000001.2.3.4",
        "+378282246310005",
    ]
    assert {kind for text in texts for kind, *_ in reference_spans(text)} == set(
        REFERENCE_DETECTORS
    )
    assert entity_spans(documents(spark, texts)) == {
        doc_id: sorted(reference_spans(text)) for doc_id, text in enumerate(texts)
    }


def test_sanitise_handles_long_repetitive_text_and_many_entities(spark):
    long_runs = [
        "a" * 300_000 + " @",
        "+1" + " (" * 150_000,
        *(pair * 150_000 for pair in ("11", "1-", "a😀", "a𐐀")),
    ]
    many_ips = " é ".join(f"10.0.{n // 256}.{n % 256}" for n in range(20_000))
    texts = [
        f"{prefix} or x@y.example"
        for prefix in [*long_runs, "x@y" + ".z" * 150_000, many_ips]
    ]
    masked = [
        f"{prefix} or [EMAIL]"
        for prefix in [*long_runs, "[EMAIL]", " é ".join(["[IP]"] * 20_000)]
    ]
    assert as_dict(sanitise(documents(spark, texts)), "doc_id", "text") == dict(
        enumerate(masked)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("broadcast_bytes", ["33554432", "1"])
def test_quasi_identifiers_are_generalised_or_removed_throughout_document(
    spark, broadcast_bytes
):
    with session_settings(spark, {"spark.filesets.broadcastBytes": broadcast_bytes}):
        texts = as_dict(
            sanitise(
                documents(spark, [*PII_TEXTS, *CLEAN_TEXTS]),
                RedactionPolicy(max_disclosure=0.8),
            ),
            "doc_id",
            "text",
        )
    assert [texts[doc_id] for doc_id in sorted(texts)] == [
        "Write to Dr quil* at [EMAIL] about the rash",
        "quil* of [REMOVED] is away, so [EMAIL] bounces",
        "Ask quil* in [REMOVED] for the form: [EMAIL]",
        "😀 [REMOVED] office: [EMAIL]. " + "and so on " * 200 + "signed quil*",
        *CLEAN_TEXTS,
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_common_words_are_generalised_only_in_identifying_bigram(spark):
    pii_texts = [
        "Maria Baker: m@b.example",
        "Ask MARIA BAKER at m@b.example",
        "m@b.example is Maria Baker, not a baker",
    ]
    clean_texts = ["Maria is out", "The baker is in", "Marian bakes"] * 5
    docs = documents(spark, pii_texts + clean_texts)
    masked = [
        "mari* bake*: [EMAIL]",
        "Ask mari* bake* at [EMAIL]",
        "[EMAIL] is mari* bake*, not a baker",
    ]
    assert as_dict(sanitise(docs), "doc_id", "text") == dict(
        enumerate(masked + clean_texts)
    )
    assert find_disclosures(docs, RedactionPolicy(pairs=False)).isEmpty()


def test_masks_named_entities_and_preserves_words_adjacent_to_quasi_identifiers(spark):
    notes = [
        "Takes zorbex for Grey  Pox",
        "grey pox (b), so takes zorbex",
        "GREY POX? Takes zorbex",
    ]
    notes += ["grey\npox takes zorbex", "now takes zorbex against grey pox"]
    clean_texts = ["takes zoos over the grey poxes", "now for a rest, so to say"] * 8
    policy = RedactionPolicy(
        kinds=(*PII_PATTERNS, named("diagnosis", ["grey pox", "Grey pox (B)"])),
        max_disclosure=0.8,
    )
    texts = as_dict(
        sanitise(documents(spark, notes + clean_texts), policy), "doc_id", "text"
    )
    assert [texts[doc_id] for doc_id in sorted(texts)] == [
        "Takes zo* for [DIAGNOSIS]",
        "[DIAGNOSIS], so takes zorbex",
        "[DIAGNOSIS]? Takes zo*",
        "[DIAGNOSIS] takes zo*",
        "now takes zo* against [DIAGNOSIS]",
        *clean_texts,
    ]


@pytest.mark.parametrize(
    "kind, names",
    [("term", ["a"]), ("person", []), ("person", ["a", " "]), ("person", "a")],
)
def test_named_rejects_invalid_kind_or_names(kind, names):
    with pytest.raises(ValueError):
        named(kind, names)


def test_strict_policy_redacts_rare_word_but_not_incidental_bigram_near_single_mention(
    spark,
):
    docs = documents(
        spark, ["Write the Dr Quillfeather office: q@clinic.example", *CLEAN_TEXTS]
    )
    texts = as_dict(sanitise(docs, STRICT_POLICY), "doc_id", "text")
    assert texts == dict(
        enumerate(["Write the Dr quil* office: [EMAIL]", *CLEAN_TEXTS])
    )


def test_generalises_with_custom_taxonomy(spark):
    policy = RedactionPolicy(
        generalise=lambda word: array(
            when(word.isin("zzyzx", "office"), "place").otherwise("thing")
        )
    )
    texts = as_dict(
        sanitise(documents(spark, [*PII_TEXTS, *CLEAN_TEXTS]), policy), "doc_id", "text"
    )
    assert texts[2] == "Ask quillfeather in place for the form: [EMAIL]"


@pytest.mark.parametrize(
    "texts, policy",
    [
        ([PII_TEXTS[1]] * 9 + CLEAN_TEXTS, RedactionPolicy()),
        (PII_TEXTS, RedactionPolicy()),
        (PII_TEXTS + CLEAN_TEXTS, RedactionPolicy(max_disclosure=1.0)),
    ],
    ids=[
        "copies of one passage",
        "an entity in every document",
        "right at the threshold",
    ],
)
def test_terms_are_not_flagged_without_evidence_of_disclosure(spark, texts, policy):
    kinds = (
        find_personal_data(documents(spark, texts), policy)
        .select(explode("spans.kind"))
        .distinct()
    )
    assert [kind for (kind,) in kinds.collect()] == ["email"]


@pytest.mark.parametrize("pairs", [False, True])
@pytest.mark.parametrize("max_disclosure", [-math.inf, 0.1])
def test_disclosures_match_reference_counts(spark, max_disclosure, pairs):
    rng = random.Random(2)

    def extract_terms(words):
        levels = [words, *([word[:n] + "*" for word in words] for n in (4, 2))]
        bigrams = (
            " ".join(pair)
            for forms in levels
            for pair in itertools.pairwise(forms)
            if pairs
        )
        return {*itertools.chain(*levels), *bigrams}

    def generate_passage(owner):
        return " ".join(
            rng.choices(
                [
                    f"name{owner}",
                    *(f"{prefix}word{suffix}" for prefix in "abc" for suffix in "xy"),
                ],
                k=3,
            )
        )

    owners = rng.choices(range(12), [12, *[2] * 11], k=150)
    doc_parts = [
        (
            generate_passage(owner),
            f"u{owner}@mail.example" if owner < 9 else "",
            generate_passage(owner),
        )
        for owner in owners
    ]
    doc_ids_by_key = defaultdict(set)
    contexts_by_pair = defaultdict(set)
    for doc_id, (before, address, after) in enumerate(doc_parts):
        context = (*before.split()[-2:], *after.split()[:2])
        doc_ids_by_key[address].add(doc_id)
        for term in extract_terms(f"{before} {address} {after}".split()):
            doc_ids_by_key[term].add(doc_id)
        for term in (
            extract_terms(context[:2]) | extract_terms(context[2:]) if address else ()
        ):
            doc_ids_by_key[address, term].add(doc_id)
            contexts_by_pair[address, term].add(context)

    def compute_expected_stats(address, term):
        n_entity, n_term, n_both = (
            len(doc_ids_by_key[key]) for key in (address, term, (address, term))
        )
        pmi = math.log(len(doc_parts) * n_both / (n_entity * n_term))
        return n_entity, n_term, n_both, pmi / math.log(len(doc_parts) / n_entity)

    policy = RedactionPolicy(max_disclosure, reach=2, pairs=pairs)
    disclosures = find_disclosures(
        documents(spark, [" ".join(parts) for parts in doc_parts]), policy
    ).collect()
    candidate_stats = {
        pair: compute_expected_stats(*pair)
        for pair, contexts in contexts_by_pair.items()
        if len(contexts) >= 3
    }
    assert disclosures and {
        (row.entity.removeprefix("email:"), row.term): row[2:] for row in disclosures
    } == {
        pair: pytest.approx(stats)
        for pair, stats in candidate_stats.items()
        if stats[-1] > max_disclosure
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "at 10.0.0.1")] * 2,
        (3, "no 1.2.3.456"),
        (None, "+378282246310005!"),
    ]
    docs = with_clashing_columns(make_df(spark, rows, DOCS_SCHEMA)).selectExpr(
        "*", "-1 AS n_chars", "1 AS doc", "2 AS terms"
    )
    sanitised_df = sanitise(docs)
    assert sanitised_df.dtypes == docs.dtypes
    assert_same_rows(
        sanitised_df.select("doc_id", "text", "n_chars").collect(),
        [
            (1, None, -1),
            (2, "", -1),
            *[(3, "at [IP]", 7)] * 2,
            (3, "no 1.2.3.456", -1),
            (None, "[PHONE]!", 8),
        ],
    )
    assert sanitised_df.drop("doc_id", "text", "n_chars").distinct().count() == 1
    overlapping_spans = find_personal_data(docs).where("doc_id IS NULL").first().spans
    assert list(map(tuple, overlapping_spans)) == [
        ("phone", 0, 16, "[PHONE]"),
        ("card", 1, 16, "[CARD]"),
    ]


def test_personal_data_query_matches_reference_without_python_udfs(
    spark, sample_tables
):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    data_dir = sample_tables / "sf0.01"
    result_df = queries.document_personal_data(spark, str(data_dir))
    assert_same_rows(
        [(*row[:6], row.spans.partition(",term:")[0]) for row in result_df.collect()],
        [
            build_expected_row(row["doc_id"], row["text"])
            for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
        ],
    )
    with_terms_df = result_df.where("n_terms > 0")
    assert (
        not with_terms_df.isEmpty()
        and with_terms_df.where("n_email + n_ip + n_card + n_phone = 0").isEmpty()
    )
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
