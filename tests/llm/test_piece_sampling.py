import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    load_sentencepiece_model,
    generate_text,
    tokenizer_path,
)
from tests.support import collect_sorted_rows, table
from tillhouse.llm.piece_lattice import PieceTrie
from tillhouse.llm.piece_sampling import decode_pieces, sample_segmentations
from tillhouse.llm.vocabularies import SentencePieceVocabulary

MODEL = "piece_bpe_32k.model"


def enumerate_encodings(text: str, alpha: float) -> dict[tuple, float]:
    """Enumerate all encodings of a short text and their probabilities by brute force."""
    model = load_sentencepiece_model()
    log_probs = PieceTrie(
        SentencePieceVocabulary(Path(tokenizer_path(MODEL)).read_bytes())
    ).log_probs

    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (piece_id := model.piece_to_id(suffix[:length])) != model.unk_id():
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[length:])
                )

    encodings = list(iter_segmentations(model.normalize(text)))
    weights = [math.exp(alpha * log_probs[list(ids)].sum()) for ids in encodings]
    return {ids: weight / sum(weights) for ids, weight in zip(encodings, weights)}


def test_returns_each_encoding_once_when_samples_exceed_possible_encodings(spark):
    expected = enumerate_encodings("the an", 0.5)
    results = sample_segmentations(
        create_documents_df(spark, [(1, "the an")]), MODEL, samples=500
    ).collect()
    assert [row.sample for row in results] == list(range(1, len(expected) + 1))
    assert {tuple(row.ids): math.exp(row.log_prob) for row in results} == pytest.approx(
        expected
    )
    assert results == sorted(results, key=lambda row: -row.perturbed)
    assert {row.log_inclusion for row in results} == {0}


def test_samples_without_replacement_with_unbiased_importance_weights(spark):
    probs = enumerate_encodings("a in", 0.1)
    num_trials = 6000
    docs_df = create_documents_df(
        spark, [(doc_id, "a in") for doc_id in range(num_trials)]
    )
    results = sample_segmentations(docs_df, MODEL, samples=3, alpha=0.1).collect()
    frequencies = Counter()
    estimated_probs = defaultdict(float)
    for row in results:
        frequencies[row.sample, tuple(row.ids)] += 1 / num_trials
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_trials
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            p * prob / (1 - p) for other_ids, p in probs.items() if other_ids != ids
        )
        assert frequencies[1, ids] == pytest.approx(prob, abs=0.02)
        assert frequencies[2, ids] == pytest.approx(second_draw_prob, abs=0.02)
        assert estimated_probs[ids] == pytest.approx(prob, abs=0.02)


def test_edge_case_encodings_are_distinct_and_round_trip(spark):
    rows = [*make_edge_case_rows(), (60, "a▁b")]
    samples_df = sample_segmentations(create_documents_df(spark, rows), MODEL)
    model = load_sentencepiece_model()
    texts = dict(rows)
    encodings = defaultdict(list)
    for row in decode_pieces(samples_df, MODEL).collect():
        assert (
            row.text
            == model.decode(row.ids)
            == (texts[row.doc_id] or "").replace("▁", " ")
        )
        assert row.lossless == (row.doc_id != 60) and row.log_inclusion <= 0
        encodings[row.doc_id].append(tuple(row.ids))
    assert encodings.pop(0) == encodings.pop(1) == [()]
    assert (
        len(encodings.pop(2)) == len(encodings.pop(3)) == 2 and len(encodings[4]) == 6
    )
    assert all(len(set(doc_encodings)) == 3 for doc_encodings in encodings.values())


def test_sampling_depends_on_row_key_and_seed_but_not_partitioning(spark):
    rows = [(doc_id, generate_text(40, doc_id % 10)) for doc_id in range(30)]
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            sample_segmentations(
                create_documents_df(spark, rows, num_partitions), MODEL, seed=seed
            )
        )
        for num_partitions, seed in [(1, 0), (5, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert len({tuple(row[2]) for row in baseline}) == 90


def test_decoding_matches_sentencepiece_for_special_and_invalid_ids(spark):
    model = load_sentencepiece_model()
    hello_ids = model.encode("hello world")
    id_sequences = [
        [],
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [35, *hello_ids],
        [model.piece_to_id("<0xC3>")],
    ]
    rows = [*enumerate(id_sequences), (8, None), (9, [None, -1, 10**6])]
    decoded_df = decode_pieces(
        table(spark, rows, "n int, ids array<int>"), MODEL
    ).orderBy("n")
    expected = [*map(model.decode, id_sequences), None, model.decode([0, 0, 0])]
    assert [row.text for row in decoded_df.collect()] == expected


def test_empty_input_returns_no_samples(spark):
    assert (
        decode_pieces(
            sample_segmentations(create_documents_df(spark, []), MODEL), MODEL
        ).collect()
        == []
    )
