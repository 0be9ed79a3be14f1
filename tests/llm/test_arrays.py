"""Test the operators' low-level array routines against pure Python reference implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tripmart.llm import attention
from tripmart.llm.batches import groups, pack, text_slices, unpack
from tripmart.llm.decontamination import winnow
from tripmart.llm.packing import best_fit_decreasing, refine_packing
from tripmart.llm.signatures import band_width, super_min_hash
from tripmart.llm.substrings import find_duplicate_spans
from tripmart.llm.words import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    CASE_SENSITIVE,
    Words,
    mix64,
    stable_argsort,
)

no_deadline = settings(deadline=None, database=None)
TEXTS = st.lists(
    st.none() | st.text("abZ9 \t\n.\x00é 😀") | st.sampled_from(EDGE_CASE_TEXTS),
    max_size=5,
)
SMALL_VOCAB_WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30)


@no_deadline
@given(TEXTS)
def test_tokenization_matches_regex_and_only_equal_ngrams_share_a_hash(texts):
    for rule, tokenize in (
        (CASE_SENSITIVE, brute_force.blank_words),
        (ALPHANUMERIC, brute_force.alphanumeric_words),
    ):
        words = Words(pa.array(["skipped", *texts], pa.string())[1:], rule)
        actual = [
            [word.decode() for word in words.of_text(i)] for i in range(len(texts))
        ]
        assert actual == list(map(tokenize, texts))
        for size in (1, 3):
            ngrams = [
                ngram
                for text in texts
                for ngram in brute_force.word_ngrams(tokenize(text), size)
            ]
            hashes = words.grams(size)[1]
            assert (
                len(set(ngrams))
                == len(set(hashes))
                == len(set(zip(ngrams, hashes, strict=True)))
            )


def test_long_word_hash_depends_on_every_byte():
    variants = {
        "a" * i + "b" + "a" * (length - i - 1)
        for length in range(1, 60)
        for i in range(length)
    }
    assert len(set(Words(pa.array(list(variants)), CASE_SENSITIVE).hashes())) == len(
        variants
    )


def test_slicing_and_grouping_preserve_all_rows():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2], "text": ["abc", None, "x" * 50, "abcdefgh", ""]}
    )
    slices = list(text_slices([batch, batch.slice(0, 0)], 10))
    assert list(map(len, slices)) == [3, 1, 1]
    assert [(key, sum(map(len, parts))) for key, parts in groups(slices, "key")] == [
        (1, 2),
        (2, 3),
    ]
    values, bounds = unpack(pack(np.arange(5), [0, 2, 2, 5])[1:], np.int64)
    assert (values.tolist(), bounds.tolist()) == ([2, 3, 4], [0, 0, 3])


@no_deadline
@given(
    st.integers(1, 12),
    st.lists(SMALL_VOCAB_WORDS, min_size=4, max_size=4),
    st.randoms(),
)
def test_winnowing_selects_common_fingerprint_in_shared_span(
    guarantee_threshold, padding, rng
):
    shared = rng.choices([b"a", b"b"], k=guarantee_threshold)
    words = Words(
        pa.array(
            [b" ".join(padding[side] + shared + padding[side + 2]) for side in (0, 1)]
        ),
        CASE_SENSITIVE,
    )
    starts, _ = winnow(words, guarantee_threshold)
    left_offsets, right_offsets = (
        set(starts - words.bounds[side] - len(padding[side])) for side in (0, 1)
    )
    assert left_offsets & right_offsets & set(range(guarantee_threshold // 3 + 1))


@settings(no_deadline, max_examples=500)
@given(SMALL_VOCAB_WORDS, st.lists(SMALL_VOCAB_WORDS, max_size=3), st.integers(1, 5))
def test_duplicate_spans_cover_exactly_the_shared_ngrams(words, blocks, size):
    block_ngrams = {
        ngram for block in blocks for ngram in brute_force.word_ngrams(block, size)
    }
    starts = [
        i
        for i, ngram in enumerate(brute_force.word_ngrams(words, size))
        if ngram in block_ngrams
    ]
    covered = {start + offset for start in starts for offset in range(size)}
    assert [
        i for span in find_duplicate_spans(words, blocks, size) for i in range(*span)
    ] == sorted(covered)


def test_early_stopping_does_not_change_a_signature():
    def compute_reference_signature(elements, size):
        signature = [size << 32] * size
        for element in elements:
            slots = list(range(size))
            hashes = mix64(
                element + GOLDEN_RATIO_64 * np.arange(1, size + 1, dtype=np.uint64)
            ).tolist()
            for rank, hash_value in enumerate(hashes):
                swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                signature[slots[rank]] = min(
                    signature[slots[rank]], (rank << 32) + hash_value % 2**32
                )
        return signature

    sets = [
        np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 3, 40, 500)
    ]
    assert super_min_hash(sets, 32).tolist() == [
        compute_reference_signature(elements, 32) for elements in sets
    ]


def test_super_min_hash_is_unbiased_with_lower_variance_than_min_hash():
    unions = np.random.default_rng(0).integers(2**64, size=(2_000, 40), dtype=np.uint64)
    left = super_min_hash(list(unions[:, :30]), 64)
    right = super_min_hash(list(unions[:, 10:]), 64)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / 64)


@no_deadline
@given(st.lists(st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1)))
def test_stable_argsort_handles_hashes_differing_only_in_low_bits(values):
    assert stable_argsort(np.array(values, np.uint64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


def test_lsh_band_width_is_maximized_within_false_negative_rate():
    assert [band_width(256, threshold, 1e-5) for threshold in (0.8, 0.85, 1)] == [
        6,
        7,
        256,
    ]
    with pytest.raises(ValueError, match="too short"):
        band_width(4, 0.5, 1e-5)


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = attention.AttentionNetwork(
        *(
            rng.normal(size=weights.shape)
            for weights in attention.init_network(3, 4, rng)
        )
    )
    instances = rng.normal(size=(6, 3))
    sizes = np.array([1, 2, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(
            np.abs(1 - labels - network.forward(instances, sizes).probability)
        ).mean()

    for weights, gradients in zip(
        network, network.gradient(instances, sizes, labels), strict=True
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-4
            )


@pytest.mark.parametrize(
    ("bins", "capacity", "fills"),
    [
        ([[6], [3]], 10, [9]),
        ([[5, 4], [5, 3]], 10, [10, 7]),
        ([[11, 4, 4], [9]], 20, [20, 8]),
        ([[12, 7], [4, 4]], 20, [20, 7]),
    ],
    ids=["move", "one for one", "two for one", "one for two"],
)
def test_refine_packing_finds_each_swap_type(bins, capacity, fills):
    assert sorted(map(sum, refine_packing(bins, capacity)), reverse=True) == fills


def test_refine_packing_uses_fewer_bins_than_best_fit():
    rng, lengths = random.Random(1), []
    for _ in range(300):
        first = rng.randint(380, 490)
        second = rng.randint(250, 255)
        lengths += [first, second, 1_000 - first - second]
    initial_bins = best_fit_decreasing(lengths, 1_000)
    n_excess_bins = len(initial_bins) - 300
    assert len(refine_packing(initial_bins, 1_000)) - 300 < 0.75 * n_excess_bins


@no_deadline
@given(st.lists(st.integers(1, 30), max_size=40))
def test_refine_packing_reaches_local_optimum(lengths):
    bins = refine_packing(best_fit_decreasing(lengths, 30), 30)
    assert sorted(length for items in bins for length in items) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins)
    for receiver in bins:
        for donor in (items for items in bins if sum(items) < sum(receiver)):
            receiver_pair_sums, donor_pair_sums = (
                list(map(sum, combinations(items, 2))) for items in (receiver, donor)
            )
            gains = {
                added - removed
                for removed in (0, *receiver, *receiver_pair_sums)
                for added in donor
            }
            gains |= {
                added - removed for removed in receiver for added in donor_pair_sums
            }
            assert not any(0 < gain <= 30 - sum(receiver) for gain in gains)
