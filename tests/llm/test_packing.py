"""Test that packing matches sequential deficit round-robin and preserves the tokenizer's IDs."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from saldo.llm import packing, tokens
from saldo.llm.packing import RoundRobinSchedule, assemble_sequences, pack_mixture
from saldo.llm.queries import standard_vocabulary
from saldo.llm.tokens import Vocabulary, tokenize
from tests.llm.corpus import documents, random_words, text, add_colliding_columns
from tests.support import make_dataframe, collect_sorted_rows

COLUMNS = "doc_id long, source string, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's  A\x0bTEST,\r\n1234 é ́x ΟΔΟΣ Σ İ no break wide \x1c 🙂 中文",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>",
    "ÄÖß.,! Ünd*** ÿµ×÷ word.word word.'s WORD!\u0338 end.\x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return standard_vocabulary()


def make_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda content: [
        *tokenizer.encode(content or "", add_special_tokens=False).ids,
        1,
    ]


def collect_ordered_pieces(pieces_df, sequence_length):
    """Collect pieces in order as dictionaries, asserting that they fill the sequences without gaps."""
    sorted_table = pieces_df.toArrow().sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    )
    pieces, position = sorted_table.to_pylist(), 0
    for piece in pieces:
        piece["ids"] = np.frombuffer(piece["ids"], "<u4").tolist()
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            position, sequence_length
        )
        assert (
            0
            < piece["length"]
            == len(piece["ids"])
            <= sequence_length - piece["offset"]
        )
        position += piece["length"]
    return pieces


def round_robin(queues, quanta):
    deficits, output = dict.fromkeys(queues, 0), []
    while any(queues.values()):
        for source, queue in queues.items():
            token_budget, deficits[source] = divmod(
                deficits[source] + quanta[source], 1
            )
            output += queue[:token_budget]
            del queue[:token_budget]
    return output


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, monkeypatch, file):
    monkeypatch.setattr(tokens, "REMEMBERED_PARTS", 40)
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 1000)
    vocabulary = Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file), 1
    )
    texts = [*EDGE_CASE_TEXTS, *[text(random_words(n % 3, n)) for n in range(30)]]
    actual = collect_sorted_rows(
        tokenize(documents(spark, enumerate(texts), 1), vocabulary)
    )
    assert [
        np.frombuffer(ids, vocabulary.dtype).tolist() for _, ids, _ in actual
    ] == list(map(make_encoder(vocabulary), texts))


def test_packing_matches_sequential_round_robin(spark, scratch, vocabulary):
    rng = random.Random(5)
    encode = make_encoder(vocabulary)
    # The second queue is exhausted early, and the last has a quantum below one token per round.
    targets = {"web": 77, "books": 50, "code": 1}
    sources = rng.choices(list(targets), [6, 2, 1], k=60)
    rows = [
        (n, source, text(random_words(n, rng.randrange(25))))
        for n, source in enumerate(sources)
    ]
    queues = {source: [] for source in targets}
    for doc_id, source, content in rows:
        queues[source] += [
            (doc_id, *indexed_token) for indexed_token in enumerate(encode(content))
        ]
    quanta = {source: Fraction(weight * 32, 128) for source, weight in targets.items()}
    shuffled_df = make_dataframe(spark, COLUMNS, rows).repartition(4)
    pieces = collect_ordered_pieces(
        pack_mixture(shuffled_df, vocabulary, scratch, targets, 32), 32
    )
    actual = [
        (p["doc_id"], *indexed_token)
        for p in pieces
        for indexed_token in enumerate(p["ids"], p["start"])
    ]
    assert actual == round_robin(queues, quanta)


def test_sequences_match_corpus_source_distribution(
    spark, scratch, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "OWN_QUEUES", 2)
    sources = ["hot"] * 50 + [None] * 20 + [f"site{n}" for n in range(30)]
    rows = [(n, source, text(random_words(n, 40))) for n, source in enumerate(sources)]
    packed_df = pack_mixture(
        make_dataframe(spark, COLUMNS, rows), vocabulary, scratch, sequence_tokens=256
    )
    counts_by_sequence = defaultdict(Counter)
    for piece in collect_ordered_pieces(packed_df, 256):
        counts_by_sequence[piece["sequence_id"]][str(piece["source"])[:3]] += piece[
            "length"
        ]
    corpus_counts = sum(counts_by_sequence.values(), Counter())
    for counts in list(counts_by_sequence.values())[:-2]:
        assert all(
            abs(counts[s] - 256 * corpus_counts[s] / corpus_counts.total()) <= 3
            for s in corpus_counts
        )


def test_edge_case_rows_round_trip(spark, scratch, vocabulary):
    rows = [(n, "a", content) for n, content in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "no id"),
        *[(7, "b", "twice")] * 2,
        (8, "b", text(random_words(8, 60_000))),
    ]
    input_df = add_colliding_columns(make_dataframe(spark, COLUMNS, rows))
    packed_df = scratch.store(pack_mixture(input_df, vocabulary, scratch))
    pieces = collect_ordered_pieces(packed_df, 2048)
    encode = make_encoder(vocabulary)
    expected = [(doc_id, encode(content)) for doc_id, _, content in rows]
    assert Counter(
        (p["doc_id"], p["doc_tokens"], indexed_token)
        for p in pieces
        for indexed_token in enumerate(p["ids"], p["start"])
    ) == Counter(
        (n, len(ids), indexed_token)
        for n, ids in expected
        for indexed_token in enumerate(ids)
    )

    token_stream = [token for piece in pieces for token in piece["ids"]]
    padded_bytes = b"".join(
        ids
        for _, ids, _ in collect_sorted_rows(assemble_sequences(packed_df, pad_id=9))
    )
    assert np.frombuffer(padded_bytes, "<u4").tolist() == token_stream + [9] * (
        -len(token_stream) % 2048
    )


def test_schedule_is_exact_for_trillions_of_tokens():
    totals = np.array([30_000_000_000_007, 999_999_999_989, 11])
    schedule = RoundRobinSchedule(totals, 2048 * totals / totals.sum())
    queue_ids = np.arange(3000) % 3
    token_offsets = np.random.default_rng(2).integers(totals[queue_ids])
    token_offsets[:3] = totals - 1
    rounds = schedule.round_of(queue_ids, token_offsets)
    assert (schedule.sent(queue_ids, rounds) <= token_offsets).all()
    assert (token_offsets < schedule.sent(queue_ids, rounds + 1)).all()
    assert (
        schedule.turns(np.array([2]), np.array([0]), np.array([11]))[2].tolist()
        == [1] * 11
    )
