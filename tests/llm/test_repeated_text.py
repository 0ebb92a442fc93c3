from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, compress
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plaudit.llm import queries
from plaudit.llm.kernels.repeats import find_maximal_repeats
from plaudit.llm.repeated_text import remove_repeats, find_repeat_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
    create_partitioned_df,
)


def brute_force_removals(texts, window):
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[start : start + window]
        for content in contents
        for start in range(len(content) - window + 1)
    )
    for content in contents:
        keep_mask = bytearray([1] * len(content))
        for start in range(len(content) - window + 1):
            if counts[content[start : start + window]] > 1:
                keep_mask[start : start + window] = bytes(window)
        yield len(content), [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(content, keep_mask))


def generate_overlapping_texts():
    rng = Random(6)
    base_words = generate_random_words(rng, 60)
    shared_text = " ".join(generate_random_words(rng, 7))
    return [
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, base_words, 2) for _ in range(25)),
        *(
            f"{' '.join(generate_random_words(rng, 9))} {shared_text[: rng.randint(25, 42)]} {i}"
            for i in range(40)
        ),
        *("".join(rng.choices("ab", [9, 1], k=300)) for _ in range(10)),
        *["é😀" * 30 + " twice"] * 2,
        " ".join(generate_random_words(rng, 14_000) + base_words),
    ]


def collect_removals(removals_df):
    return [
        (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in removals_df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize(
    "window, max_anchor_passages", [(40, 1024), (40, 3), (5, 1024)]
)
def test_removal_matches_brute_force_with_and_without_splitting_anchors(
    spark, window, max_anchor_passages
):
    texts = generate_overlapping_texts()
    removals_df = remove_repeats(documents(spark, texts), window, max_anchor_passages)
    assert collect_removals(removals_df) == list(brute_force_removals(texts, window))


def test_default_minimum_repeat_length_is_400_bytes(spark, no_broadcasts):
    text_a, text_b = (
        " ".join(generate_random_words(Random(seed), 200)) for seed in range(2)
    )
    texts = [
        f"<{text_a[:399]}>",
        f"[{text_a[:399]}]",
        f"<{text_b[:400]}>",
        f"[{text_b[:400]}]",
    ]
    removals = collect_removals(remove_repeats(documents(spark, texts)))
    assert [row[1] for row in removals] == [[], [], [(1, 401)], [(1, 401)]]


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    rows = [(1, "the same row", None)] * 2 + [
        (1, "only once here", None),
        (None, "no id, the same row", None),
    ]
    assert sorted(
        row.kept
        for row in remove_repeats(create_partitioned_df(spark, rows), 10).collect()
    ) == [*(b"", b"", b"no id, ", b"only once here")]


def test_repeat_groups_have_identical_occurrences_and_cover_removed_spans(spark):
    texts = generate_overlapping_texts()[:-1]
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for row in find_repeat_groups(documents(spark, texts), 40).collect():
        groups[row.repeat_id].append(
            texts[row.doc_id].encode()[row.start : row.start + row.length]
        )
        covered_offsets[row.doc_id].update(range(row.start, row.start + row.length))
    assert all(
        len(occurrences) > 1 and len(set(occurrences)) == 1
        for occurrences in groups.values()
    )
    assert max(map(len, groups.values())) >= 20
    for doc_id, (_, spans, _) in enumerate(brute_force_removals(texts, 40)):
        assert covered_offsets[doc_id] == {
            offset for span in spans for offset in range(*span)
        }


@given(
    st.lists(
        st.tuples(*[st.text("ab", max_size=6).map(str.encode)] * 2),
        min_size=2,
        max_size=7,
    )
)
def test_maximal_repeats_and_occurrences_match_brute_force(contexts):
    expected = set()
    for (left, right), (other_left, other_right) in combinations(contexts, 2):
        shared_left, shared_right = commonprefix([left[::-1], other_left[::-1]])[
            ::-1
        ], commonprefix([right, other_right])
        if len(shared_left + shared_right) >= 3:
            repeat = shared_left + b"|" + shared_right
            occurrences = [
                (i, len(a) - len(shared_left))
                for i, (a, b) in enumerate(contexts)
                if repeat in a + b"|" + b
            ]
            expected.add((len(repeat), frozenset(occurrences)))
    scans = find_maximal_repeats(
        [left + b"|" + right for left, right in contexts],
        [len(left) for left, _ in contexts],
        4,
    )
    actual = [
        (length, frozenset(suffixes[a:b]))
        for suffixes, intervals in scans
        for length, a, b in intervals
    ]
    assert Counter(actual) == Counter(expected)


def test_handles_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    docs = sorted(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc.doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc, (n_bytes, spans, retained_bytes) in zip(
            docs, brute_force_removals([doc.text for doc in docs], 400)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeat_removal(spark, small_dir).collect()))
        == expected
    )
