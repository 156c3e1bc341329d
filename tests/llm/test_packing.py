import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from namesake.llm import packing
from namesake.llm.bin_packing import best_fit_decreasing, improve_by_swaps
from namesake.llm.jobs import training_encoder
from namesake.llm.packing import assemble_sequences, pack_documents
from tests.llm.texts import EDGE_CASE_ROWS, make_prose, records, table, tokenize_texts


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = np.array([4, 4, 3, 3, 3, 3] * 10)
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(set(initial_bins)) == 24
    assert len(set(improve_by_swaps(lengths, initial_bins, 10))) == 20


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=25))
def test_swap_search_reaches_local_maximum_of_squared_fill(items):
    lengths = np.array(items)
    bins = improve_by_swaps(lengths, np.arange(len(items)), 40)
    bin_contents = [lengths[bins == bin_id].tolist() for bin_id in set(bins)]
    assert max(map(sum, bin_contents)) <= 40

    def subset_sums(bin_items: list[int]) -> set[int]:
        return {
            sum(subset)
            for n in range(3)
            for subset in itertools.combinations(bin_items, n)
        }

    for target, source in itertools.permutations(bin_contents, 2):
        for gain in {
            added - removed
            for removed in subset_sums(target)
            for added in subset_sums(source)
        }:
            assert not (
                0 < gain <= 40 - sum(target) and sum(target) + gain > sum(source)
            )


@pytest.mark.parametrize("group_size", [60, 50_000])
def test_sequences_contain_every_token_exactly_once(spark, either_plan, group_size):
    rows = [(n, make_prose(n, n % 40)) for n in range(150)] + EDGE_CASE_ROWS
    packed_df = pack_documents(table(spark, rows), training_encoder(), 64, group_size)
    chunks = records(packed_df)

    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, tokenize_texts("byte_bpe_50k.json", [t for _, t in rows], 2)
    ):
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        for chunk, (start, end) in enumerate(itertools.pairwise(boundaries)):
            crc = zlib.crc32(np.array(ids[start:end], "<u4"))
            expected[doc_id, chunk, start, end - start, crc, tuple(ids[start:end])] += 1
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert (
        Counter((*map(chunk.get, columns), tuple(chunk["ids"])) for chunk in chunks)
        == expected
    )

    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    for chunk in chunks:
        assert (
            sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]]
            == chunk["ids"]
        )
    assert max(map(len, sequences.values())) == 64
    assert (
        len(sequences) <= math.ceil(sum(chunk["length"] for chunk in chunks) / 64) + 6
    )


def test_token_ids_are_excluded_from_search_and_do_not_affect_packing(
    spark, monkeypatch
):
    original_pack = packing._pack

    def pack_rejecting_ids(chunks, capacity):
        if "ids" in chunks.column_names:
            raise ValueError("Token ids were sent to the search.")
        return original_pack(chunks, capacity)

    monkeypatch.setattr(packing, "_pack", pack_rejecting_ids)
    documents = table(spark, [(n, make_prose(n, n % 40)) for n in range(60)])
    with_ids_df, without_ids_df = (
        pack_documents(documents, training_encoder(), 64, with_ids=with_ids).drop("ids")
        for with_ids in (True, False)
    )
    assert sorted(with_ids_df.collect()) == sorted(without_ids_df.collect())


def test_empty_input_produces_no_sequences(spark):
    assert pack_documents(table(spark, []), training_encoder()).count() == 0
