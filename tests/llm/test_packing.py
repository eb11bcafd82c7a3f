import os
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitloom.llm import queries
from fitloom.llm.packing import HilbertCurve, assemble_sequences, pack_documents
from fitloom.llm.tokenizing import Vocabulary
from tests.llm.samples import BASIC_ROWS, make_documents_df, generate_text, count_values
from tests.support import collect_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    return Vocabulary.from_file(tokenizer_file).encoder()


def sort_and_check_pieces(pieces_df, sequence_length):
    """Return the sorted pieces, asserting that they fill the sequences contiguously from sequence 0."""
    sorted_pieces = sorted(
        collect_rows(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )
    token_offset = 0
    for piece in sorted_pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            token_offset, sequence_length
        )
        assert 0 < piece["length"] <= sequence_length - piece["offset"]
        token_offset += piece["length"]
    return sorted_pieces


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.sampled_from([" ", "\n", " ", "'s", "'LL", "<|endoftext|>", "12"])
    ).map("".join)
)
@example("\n" * 1_100_000 + "x")
def test_fast_encoder_matches_reference_tokenizer(encode, ids_of, text):
    assert encode(text).tolist() == ids_of(text)


def test_encoder_supports_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert Vocabulary.from_file(path).encoder()("Two  Words").tolist() == expected


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    curve = HilbertCurve(dimensions, bits)
    cells = sorted(product(range(2**bits), repeat=dimensions), key=curve.key)
    assert [curve.key(cell) for cell in cells] == list(range(len(cells)))
    assert (np.abs(np.diff(cells, axis=0)).sum(axis=1) == 1).all()


def test_documents_can_be_reconstructed_from_pieces(
    spark, corpus_rows, tokenizer_file, ids_of
):
    restored = []
    for piece in sort_and_check_pieces(
        pack_documents(make_documents_df(spark, corpus_rows), tokenizer_file, 100), 100
    ):
        if piece["start"] == 0:
            restored.append((piece["doc_id"], piece["doc_tokens"], []))
        assert piece["start"] == len(restored[-1][2])
        restored[-1][2].extend(np.frombuffer(piece["ids"], "<u4").tolist())
    expected = [(doc_id, (*ids_of(text), 0)) for doc_id, text in corpus_rows]
    assert all(token_count == len(token_ids) for _, token_count, token_ids in restored)
    assert Counter(
        (doc_id, tuple(token_ids)) for doc_id, _, token_ids in restored
    ) == Counter(expected)


def test_packing_is_independent_of_input_partitioning(spark, tokenizer_file):
    docs_df = make_documents_df(spark, BASIC_ROWS)
    assert count_values(pack_documents(docs_df, tokenizer_file)) == count_values(
        pack_documents(docs_df.repartition(7), tokenizer_file)
    )


def test_same_topic_documents_are_packed_together(spark, tokenizer_file):
    topics = [
        "apple pear plum fig",
        "iron zinc lead tin",
        "rain snow hail fog",
        "cat dog cow hen",
    ]
    texts = [
        " ".join(
            topics[n % 4].split()[int(word[1:])]
            for word in generate_text(n, 80, 4).split()
        )
        for n in range(200)
    ]
    pieces = sort_and_check_pieces(
        pack_documents(
            make_documents_df(spark, list(enumerate(texts))), tokenizer_file
        ),
        1024,
    )
    assert (
        sum(
            previous["doc_id"] % 4 != current["doc_id"] % 4
            for previous, current in pairwise(pieces)
        )
        < 25
    )


@pytest.mark.parametrize(
    ("words", "last"), [(10, [257, 257, 0, 9, 9, 9, 9, 9]), (11, [257, 257, 257, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer_file, words, last
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, " a" * words)]), tokenizer_file, 8
    )
    sequences = collect_rows(
        assemble_sequences(pieces_df, 8, pad_id=9).orderBy("sequence_id")
    )
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences] == [
        [257] * 8,
        last,
    ]


def test_packing_query(spark, medium_dir, realistic_rows, ids_of):
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in realistic_rows
    }
    packed_counts = Counter()
    for piece in sort_and_check_pieces(
        queries.hilbert_packing(spark, medium_dir), 1024
    ):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] : piece["start"] + piece["length"]]
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
