import itertools
import random

from hypothesis import given
from hypothesis import strategies as st

from spark_filesets.llm.licence_templates import NOTICES, Template
from spark_filesets.llm.licences import scan_licences
from spark_filesets.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import documents, with_clashing_columns, words
from tests.support import as_dict

TOKENS = st.lists(st.integers(0, 2), max_size=14)


def findings(spark, texts, *args):
    findings_by_doc = as_dict(
        scan_licences(with_clashing_columns(documents(spark, texts)), *args),
        "doc_id",
        "findings",
    )
    return [findings_by_doc[doc_id] for doc_id in range(len(texts))]


@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_matching_statistics_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (
                sequence_id,
                stop,
                max(
                    n
                    for n in range(min(stop, end) + 1)
                    if tokens[stop - n : stop] == text[end - n : end]
                ),
            )
            for sequence_id, tokens in enumerate(sequences)
            for stop in range(1, len(tokens) + 1)
        }
        assert length == max((n for _, _, n in expected), default=0)
        assert sorted(automaton.occurrences(state, length, 2)) == sorted(
            match for match in expected if match[2] >= 2
        )


def test_distinguishes_similar_licence_notices(spark):
    for label, doc_findings in zip(
        NOTICES,
        findings(spark, [f"two words\n# {text}\nmore" for text in NOTICES.values()]),
    ):
        assert {finding.label for finding in doc_findings} == {label}
        assert (doc_findings[0].first_word, doc_findings[0].coverage) == (2, 1.0)


def test_matches_are_chained_across_edits_but_not_across_long_gaps_or_out_of_order(
    spark,
):
    notice = NOTICES["mit"].split()
    filler = words(random.Random(0), 50)
    thirds = notice[:29], notice[29:58], notice[58:]
    edited = [*notice[:20], "Example", "Corp", *notice[22:50], *notice[55:]]
    gapped = [*thirds[0], *filler, *thirds[1], *filler, *thirds[2]]
    texts = [edited, gapped, [*thirds[2], *thirds[1], *thirds[0]], notice + notice]
    edited_findings, gapped_findings, reordered_findings, repeated_findings = findings(
        spark, list(map(" ".join, texts))
    )
    assert [(finding.label, finding.first_word) for finding in edited_findings] == [
        ("mit", 0)
    ]
    assert 0.85 < edited_findings[0].coverage < 0.95 and edited_findings[
        0
    ].n_words >= len(edited)
    assert (
        gapped_findings,
        reordered_findings,
        [finding.coverage for finding in repeated_findings],
    ) == ([], [], [1.0, 1.0])


def test_coverage_matches_brute_force_best_chain(spark):
    def brute_force_coverage(matches):
        """Return the best coverage over all chains of ``(start, first, stop)`` matches in template order with no long gaps."""
        chains = (
            chain
            for n in range(1, len(matches) + 1)
            for chain in itertools.combinations(matches, n)
        )
        return max(
            sum(stop - first for _, first, stop in chain) / len(template)
            for chain in chains
            if all(
                b[1] >= a[2] and b[0] - (a[0] + a[2] - a[1]) <= 20
                for a, b in itertools.pairwise(chain)
            )
        )

    rng, texts, expected = random.Random(1), [], []
    template = words(rng, 60)
    for _ in range(200):
        text, matches = [], []
        for first in sorted(
            range(0, 60, 10), key=lambda offset: offset + rng.gauss(0, 6)
        ):
            text += words(rng, rng.choice([1, 1, 1, 3, 3, 20, 21]))
            stop = first + rng.choice([3, 4, 9, 10, 10, 10])
            matches += [(len(text), first, stop)] * (stop - first >= 4)
            text += template[first:stop]
        texts.append(" ".join(text))
        expected.append(
            [best] if (best := brute_force_coverage(matches)) >= 0.6 else []
        )
    actual = findings(spark, texts, [Template("made-up", " ".join(template))])
    assert [
        [finding.coverage for finding in doc_findings] for doc_findings in actual
    ] == expected and any(expected)


def test_finds_every_phrase_occurrence_and_handles_edge_case_texts(spark):
    texts = [None, "", "a", "a", "A,a_a", "a aé", "x " * 700_000 + "a a"]
    actual = findings(spark, texts, [Template("echo", "a a")])
    assert [
        [finding.first_word for finding in doc_findings] for doc_findings in actual
    ] == [[], [], [], [], [0, 1], [], [700_000]]
    docs = documents(spark, ["CC BY-NC"])
    assert [len(row.findings) for row in scan_licences(docs.union(docs)).collect()] == [
        1,
        1,
    ]
    assert findings(spark, []) == []
