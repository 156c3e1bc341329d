import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from namesake.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from namesake.llm.shingles import Similarity
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    Row,
    apply_random_edits,
    make_prose,
    table,
    words,
)
from tests.support import components, rows


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def corpus() -> list[Row]:
    rng = random.Random(0)
    texts = [
        *(make_prose(n, 5 + n) for n in range(40)),
        # Many edited copies of one text. Some match only each other, and some match nothing.
        *(apply_random_edits(make_prose(100, 90), n, n % 4) for n in range(40)),
        *(
            apply_random_edits(
                apply_random_edits(make_prose(100, 90), 500, 3), 600 + n, 1
            )
            for n in range(5)
        ),
        # Transitive matches: sliding windows, and prefixes that grow across size bands.
        *(make_numbered_words(n, n + 40) for n in range(0, 50, 5)),
        *(
            make_numbered_words(1000, 1000 + n)
            for n in (5, 6, 7, 8, 10, 12, 16, 20, 25, 32, 41, 70)
        ),
        # Pairs exactly at the similarity threshold and just below it.
        *(make_numbered_words(2000, 2000 + n) for n in (79, 104)),
        *(make_numbered_words(3000, 3000 + n) for n in (78, 104)),
        # Short texts dominated by a shared prefix, and texts with a two-word vocabulary.
        *(
            f"{make_numbered_words(4000, 4014)} {make_prose(200 + n, n % 7)}"
            for n in range(25)
        ),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)),
        "one  TWO\tthree",
        "One two three",
        apply_random_edits(make_prose(9006, 6000), 1, 100),
        make_prose(9010, 31),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, make_prose(77, 20))]


def shingles(text: str | None, width: int = 5) -> frozenset:
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def links(
    sets: list[frozenset], threshold: Fraction
) -> dict[tuple[int, int], Fraction]:
    pairs = itertools.combinations(
        [n for n, shingle_set in enumerate(sets) if shingle_set], 2
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: jaccard for pair, jaccard in similarities.items() if jaccard >= threshold
    }


def expected_groups(documents: list[Row]) -> list[tuple]:
    sets = [shingles(text) for _, text in documents]
    group_ids = {n: n for n in range(len(sets))} | components(
        links(sets, Fraction(3, 4))
    )

    def get_min_doc_id(n: int) -> int | None:
        ids = [documents[m][0] for m in group_ids if group_ids[m] == group_ids[n]]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (doc_id, len(sets[n]), get_min_doc_id(n))
        for n, (doc_id, _) in enumerate(documents)
    ]


def test_groups_match_brute_force_reference(spark, in_small_pieces):
    assert rows(near_duplicate_groups(table(spark, corpus()))) == Counter(
        expected_groups(corpus())
    )


def test_deduplication_keeps_one_row_per_group(spark):
    documents = corpus() + [(9001, None)]
    grouped_rows = list(zip(documents, expected_groups(documents)))
    representatives = {
        row for row, (doc_id, size, min_id) in grouped_rows if size and doc_id == min_id
    }
    empty_docs = [row for row, (_, size, _) in grouped_rows if not size]
    deduplicated_df = drop_near_duplicates(table(spark, documents))
    assert rows(deduplicated_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in [*representatives, *empty_docs]
    )


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(3, 4), 5), (Fraction(2, 5), 2)]
)
def test_finds_all_pairs_meeting_threshold(spark, threshold, width):
    documents = [row for row in corpus() if row[0] is not None and 0 <= row[0] < 9000]
    min_id_by_set = {
        shingles(text, width): doc_id for doc_id, text in reversed(documents)
    }
    sets = sorted(min_id_by_set, key=min_id_by_set.get)
    actual = similar_pairs(table(spark, documents), Similarity(float(threshold), width))
    edges = links(sets, threshold).items()
    expected = [
        (min_id_by_set[sets[a]], min_id_by_set[sets[b]], float(jaccard))
        for (a, b), jaccard in edges
    ]
    assert rows(actual.pairs) == rows(expected)
    assert rows(actual.members) == rows(
        (n, min_id_by_set[shingles(text, width)]) for n, text in documents
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
